"""Column builders shared by the operators and jobs."""

from reelscope.functions.text import (contains_all, digits_to_int, dmy_date, genre_stem, lacks,
                                      literal_regex, pieces, split_literal, strip_one_cr, word_list,
                                      year_token)

__all__ = ["contains_all", "digits_to_int", "dmy_date", "genre_stem", "lacks", "literal_regex",
           "pieces", "split_literal", "strip_one_cr", "word_list", "year_token"]
