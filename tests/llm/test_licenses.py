"""Test exact matching of license names and fuzzy matching of license notices."""

import pytest

from hearthledger.llm.license_templates import NOTICES, Template
from hearthledger.llm.licenses import scan_licenses
from tests.llm.brute_force import (
    edit_distance,
    find_phrase_positions,
    tokenize_words,
    windows,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
)


def test_finds_all_phrase_occurrences(spark):
    random_choices = TextGenerator(1).random.choices
    fragments = [
        "MIT ",
        "license",
        "-",
        " ",
        "\n",
        "General Public ",
        "é",
        "mit_",
        " x x ",
    ]
    texts = ["".join(random_choices(fragments, k=60)) for _ in range(40)]
    texts += [
        *EDGE_CASE_TEXTS,
        "mit license " * 20_000,
        "ends in mit",
        "license starts",
    ]
    phrases = ["MIT License", "general public license", "x x x x", "license"]

    scanned_df = scan_licenses(
        documents(spark, enumerate(texts)), [Template(p, p) for p in phrases]
    )
    for doc_id, (n_words, matches) in collect_by_doc_id(
        scanned_df, "n_words", "matches"
    ).items():
        expected = [
            (pos, p) for p in phrases for pos in find_phrase_positions(texts[doc_id], p)
        ]
        assert n_words == len(tokenize_words(texts[doc_id]))
        assert sorted((match.start, match.label) for match in matches) == sorted(
            expected
        )


def test_matches_edited_but_not_shuffled_or_truncated_notices(spark):
    generator = TextGenerator(2)
    notice = tokenize_words(
        next(template.text for template in NOTICES if template.label == "bsd")
    )
    edited = [*notice[:6], "by", "acme", "ltd", *notice[6:14], *notice[15:]]
    bodies = [
        notice,
        edited,
        notice * 2,
        notice[:10],
        notice[14:] + notice[7:14] + notice[:7],
    ]
    texts = [
        " ".join(generator.words(30) + body + generator.words(30)) for body in bodies
    ]

    matches = collect_by_doc_id(
        scan_licenses(documents(spark, enumerate(texts))), "matches"
    )
    spans = {
        i: [(m.start, m.end, m.label, m.score) for m in matches[i]] for i in matches
    }
    expected_score = pytest.approx(1 - edit_distance(notice, edited) / len(edited))
    assert spans == {
        0: [(30, 51, "bsd", 1.0)],
        1: [(30, 53, "bsd", expected_score)],
        2: [(30, 51, "bsd", 1.0), (51, 72, "bsd", 1.0)],
        3: [],
        4: [],
    }


def test_notice_score_uses_best_substring_regardless_of_context(spark):
    generator = TextGenerator(3)
    (template,) = [candidate for candidate in NOTICES if candidate.label == "bsd"]
    notice, texts = tokenize_words(template.text), []
    for case in range(24):
        middle = generator.edited(" ".join(notice[4:-4]), case % 3).split()
        body = notice[:4] + middle + notice[-4:]
        if case % 4 == 3:
            body[1] = "changed"
        texts.append(
            generator.words(3)
            + notice[:3] * (case % 6)
            + body
            + notice[-4:] * (case // 6)
        )

    docs = documents(spark, enumerate(map(" ".join, texts)))
    for doc_id, scores in collect_by_doc_id(
        scan_licenses(docs, [template]), "matches.score"
    ).items():
        spans = [
            span for size in range(15, 29) for span in windows(texts[doc_id], size)
        ]
        best_score = max(
            1 - edit_distance(notice, span) / max(len(notice), len(span))
            for span in spans
        )
        assert scores == [pytest.approx(best_score)]


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="must have words"):
        scan_licenses(documents(spark, []), [Template("blank", "...")])
