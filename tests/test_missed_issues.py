"""Titles on social issues without a keyword, in made-up catalogues where certain words go with the keyword."""

from __future__ import annotations

import random

from reelscope.plans.missed_issues import find_missed_issue_titles
from tests.helpers import write_table, write_titles

TOPICS = "topic_id int, topic string, term_a string, term_b string"


def test_titles_without_the_keyword_are_found(spark, tmp_dir):
    rng = random.Random(3)
    plain = lambda: rng.sample("river garden chef comedy singer winter island lawyer summer village".split(), 5)
    told = lambda: plain() + rng.sample("glacier drought carbon melting emissions".split(), 3)
    texts = [" ".join(["ecology", *told()]) for _ in range(150)] + [" ".join(plain()) for _ in range(150)]
    missed = [" ".join(told()) for _ in range(10)]
    folder = write_titles(spark, tmp_dir, [{"description": t} for t in [*texts, *missed, None, ""]])
    write_table(spark, folder, "topic_terms", [(1, "ecology", "ecology", None)], TOPICS)
    found = find_missed_issue_titles(spark, folder).collect()
    assert {r.show_id for r in found} == {f"s{i}" for i in range(301, 311)}
    assert all(set(r.telling_words) & {"glacier", "drought", "carbon", "melting", "emissions"} for r in found)


def test_keywords_among_random_words_give_nothing(spark, tmp_dir):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "river garden chef comedy singer winter".split() for b in "abcdefgh"]
    texts = [" ".join([*rng.sample(words, 12), *["ecology"] * (i % 4 == 0)]) for i in range(200)]
    folder = write_titles(spark, tmp_dir, [{"description": t} for t in texts])
    write_table(spark, folder, "topic_terms", [(1, "ecology", "ecology", None)], TOPICS)
    assert find_missed_issue_titles(spark, folder).count() == 0


def test_nothing_to_learn_from_gives_nothing(spark, tmp_dir):
    folder = write_titles(spark, tmp_dir, [{"description": "river garden"}, {"description": None}])
    write_table(spark, folder, "topic_terms", [(1, "ecology", "ecology", None)], TOPICS)
    assert find_missed_issue_titles(spark, folder).count() == 0
