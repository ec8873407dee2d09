"""Test license phrase matching at any position and fuzzy matching of edited notices."""

import re

import pytest

from tests.expected import assert_same_rows
from tests.llm import corpus
from tillworks.llm import jobs
from tillworks.llm.license_templates import NOTICES, Template
from tillworks.llm.licenses import scan_licenses

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
EDGE_CASE_TEXTS = [
    *(
        "CC-BY",
        "cc by cc by,CC\nBY",
        "cc cc by by",
        "by cc",
        "cc",
        "écc by",
        "cc byé",
        "cc by",
        "cc_by",
    ),
    *(
        "All rights",
        "ALL RIGHTS RESERVED. General Public License; cc by",
        "all other rights reserved",
    ),
]


def brute_force(rows):
    for doc_id, text, *_ in rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        yield doc_id, len(words), len(matches), min(starts, default=None), max(
            starts, default=None
        ), labels


def test_base_phrase_positions_match_brute_force(spark, tmp_path, small_shop):
    rows = [
        *corpus.read_sample_rows(small_shop),
        *corpus.edge_case_documents(),
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "cc by")] * 2,
    ]

    scanned = jobs.license_scan(
        spark, corpus.write(tmp_path, "documents", rows)
    ).collect()

    assert_same_rows([row[:6] for row in scanned], brute_force(rows))
    for row in scanned:
        assert set(filter(None, row.base_labels.split(","))) <= set(
            row.labels.split(",")
        )
        assert row.score == (1 if row.labels else 0)


def test_labels_one_line_license_statements(spark, tmp_path):
    labels_by_text = {
        "Released under the MIT License.": "mit",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "Admission is free of charge to any person.": "",
    }
    scanned = jobs.license_scan(
        spark, corpus.write(tmp_path, "documents", enumerate(labels_by_text))
    )
    assert [row.labels for row in sorted(scanned.collect())] == list(
        labels_by_text.values()
    )


def test_merges_only_nearby_alignment_diagonals(spark, tmp_path):
    words = [f"w{i}" for i in range(20)]
    edited = ["lead", *words[:6], "two", "more", *words[6:12], *words[13:]]
    texts = [
        edited,
        words + words,
        [*words[:10], *["gap"] * 30, *words[10:]],
        words[3:],
        words[::-1],
    ]
    docs = corpus.table(spark, tmp_path, enumerate(map(" ".join, texts)))

    scanned = sorted(
        scan_licenses(docs, [Template("own", " ".join(words), "w0 w1 w2")]).collect()
    )

    spans = [
        [(match.first_word, match.last_word, match.score) for match in row.matches]
        for row in scanned
    ]
    assert spans == [
        [(1, 21, pytest.approx(19 / 21))],
        [(0, 19, 1), (20, 39, 1)],
        [],
        [],
        [],
    ]


def test_edited_notices_match_only_their_own_label(spark, tmp_path):
    edited = [
        " ".join([*words[:-4], "INSERTED", *words[-4:]])
        for words in (notice.text.split() for notice in NOTICES)
    ]
    scanned = sorted(
        scan_licenses(
            corpus.table(spark, tmp_path, enumerate(edited)), NOTICES
        ).collect()
    )
    assert [[match.label for match in row.matches] for row in scanned] == [
        [notice.label] for notice in NOTICES
    ]


def test_labels_individual_paragraphs_and_covers_full_notice(spark, tmp_path):
    mit = [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
        'The software is provided "as is", without warranty of any kind, express or implied, including but not '
        "limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no "
        "event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in "
        "an action of contract, tort or otherwise, arising from, out of or in connection with the software or the use "
        "or other dealings in the software.",
    ]
    bsd = (
        "3. Neither the name of the University nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    )
    docs = corpus.table(spark, tmp_path, enumerate([" ".join(mit), *mit, bsd]))

    full_notice, *paragraphs = sorted(scan_licenses(docs).collect())

    assert [{match.label for match in row.matches} for row in paragraphs] == [
        {"mit"},
        {"mit"},
        {"mit"},
        {"bsd"},
    ]
    covered = {
        pos
        for match in full_notice.matches
        for pos in range(match.first_word, match.last_word + 1)
    }
    assert covered == set(range(full_notice.n_words))
