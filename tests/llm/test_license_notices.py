"""License notices in made-up texts, against comparison at every word and against edit distances."""

from __future__ import annotations

import random
import re

from laptrace.llm import license_notices as notices

SCHEMA = "doc_id bigint, text string, notices string"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def found(spark, texts):
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], SCHEMA)
    rows = sorted(notices.find_notices(df).collect())
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    return rows


def exact_places(text):
    """Word numbers at which a phrase stands word for word."""
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    phrases = [(p, p.split()) for p, _ in notices.BASE_NOTICES]
    return len(words), sorted((k, p) for p, q in phrases for k in range(len(words)) if words[k : k + len(q)] == q)


def test_exact_places_equal_a_comparison_at_every_word(spark):
    rng = random.Random(6)
    pieces = "gnu general public license Apache LICENSE cc by mit é ü1 the nc gnu".split()
    texts = ["".join(rng.choice(pieces) + rng.choice([" ", "-", "\n", "; ", "_", ""]) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    texts += [None, "", "...", "mit license", "MIT LICENSE" + " x" * 50_000 + " cc by", "cc by " * 3000]
    for row, text in zip(found(spark, texts), texts):
        places = sorted((n.word, n.phrase) for n in row.notices if n.edits == 0 and n.phrase in dict(notices.BASE_NOTICES))
        assert (row.n_words, places) == exact_places(text)


def test_small_differences_are_found_and_reported_with_their_place(spark):
    texts = {
        "© Under the MIT Licence.": ("mit", "MIT Licence", 1),
        "see Apache-Licenze 2.0": ("apache", "Apache-Licenze", 1),
        "the GNU Genral Public Licence": ("gpl", "GNU Genral Public Licence", 2),
        "Permision is hereby granted, free of charge, to any person obtaining a copy": (
            "mit", "Permision is hereby granted, free of charge, to any person obtaining a copy", 1,
        ),
        "le GNU Lesser General Public License": ("lgpl", "GNU Lesser General Public License", 0),
    }
    for row, (text, want) in zip(found(spark, texts), texts.items()):
        assert [(n.label, text[n.start : n.end], n.edits) for n in row.notices] == [want]


def test_other_texts_have_no_notices(spark):
    texts = ["commit license", "mit Lizenz", "cc bye", "a driving license", "general public", "kit license", "bsdlicense"]
    assert [r.notices for r in found(spark, texts)] == [[]] * len(texts)


def test_every_pattern_within_the_edits_is_reached_by_a_seed():
    """Random edits within the longer words never destroy all pieces of a phrase."""
    finder, rng = notices.NoticeFinder(notices.BASE_NOTICES), random.Random(7)
    for _ in range(2000):
        k = rng.choice([0, 1, 3])
        notice = finder.notices[k]
        letters = list(notice.phrase)
        for _ in range(notice.edits):
            at = rng.randrange(5, len(letters) - 1)
            if rng.random() < 0.5 and len(letters) > 8:
                del letters[at]
            else:
                letters[at] = rng.choice("abcxyz")
        text = f" {''.join(letters)} "
        if notice.pattern.search(text):
            assert k in [p.notice for p in finder.places(text)]


def test_empty_table(spark):
    assert found(spark, []) == []
