"""Analysis presets: the social-issue topics, genre stems and category rules.

These are parameters of the reports, kept together so callers can swap them.
"""

# The nine preset social-issue topics searched in descriptions, as
# (label, required phrases).  Matching is case-sensitive substring search;
# a topic with two phrases needs both, in any order and at any distance.
PRESET_TOPICS = [
    ("global warming", ["global warming"]),
    ("ecology", ["ecology"]),
    ("environmental", ["environmental"]),
    ("climate change", ["climate change"]),
    ("women rights", ["women rights"]),
    ("harassment", ["harassment"]),
    ("racism", ["racism"]),
    ("women and rights", ["women", "rights"]),
    ("police and violence", ["police", "violence"]),
]

# Genre presets of the genre-trend analyses: (platform, genre).  A genre is
# matched by its first four characters (its stem) anywhere in listed_in.
GENRE_PRESETS = [
    ("aurora", "Independent movies"),
    ("borealis", "Arts, Entertainment, and Culture"),
    ("aurora", "Documentaries"),
    ("borealis", "Documentaries"),
]

DEFAULT_GENRE = "Documentaries"

# Genre-mix category rules per platform: (label, must contain, must not contain).
GENRE_MIX_RULES = {
    "aurora": [
        ("Documentaries", ["Documentaries"], []),
        ("Docuseries", ["Docuseries"], ["Reality TV"]),
        ("Independent Movies", ["Independent Movies"], []),
    ],
    "borealis": [
        ("Documentary", ["Documentary"], []),
        ("Culture", ["Culture"], []),
        ("Special Interest", ["Special Interest"], []),
    ],
}

DEFAULT_PERSON = "Orin Maleck"
OTHER_LABEL = "Other"

# Genre labels that themselves contain the list separator ", "; they are kept
# whole when listed_in is split into labels.
COMMA_LABELS = ["Arts, Entertainment, and Culture"]
