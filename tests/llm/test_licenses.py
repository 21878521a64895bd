"""License phrases and changed copies of long notices are found at their places."""

from __future__ import annotations

import random

import brute_force
import made_up
from linetally.llm.licenses import BASE_PHRASES, LICENSE_TEXTS, NOTICES, find_licenses

MIT = next(words for words, label in NOTICES.items() if label == "mit" and len(words.split()) > 30)


def test_phrases_at_every_place(spark):
    rng = random.Random(3)
    texts = dict(enumerate(made_up.ODD_TEXTS))
    for phrase in BASE_PHRASES:
        texts[len(texts)] = phrase.upper()
        texts[len(texts)] = f"{made_up.text(rng, 30)} {phrase}, {phrase}. {made_up.text(rng, 9)}"
        texts[len(texts)] = phrase.replace(" ", " or ")
    texts[len(texts)] = "cc by nc cc by nc by nc under the mit license version 2"
    found = made_up.table_of(find_licenses(made_up.documents(spark, texts)), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    for doc, value in texts.items():
        n_words, places, labels = brute_force.phrase_places(value, BASE_PHRASES)
        assert found[doc] == (n_words, len(places), places[0] if places else None, places[-1] if places else None, labels)


def test_changed_copies_of_a_long_notice(spark):
    rng = random.Random(4)
    before, after = made_up.text(rng, 50), made_up.text(rng, 50)
    words = MIT.split()
    changed = words[:20] + ["newly", "added"] + words[20:30] + words[31:]
    texts = {1: f"{before} {MIT} {after}", 2: f"{before} {' '.join(changed)} {after}", 3: f"{before} {' '.join(words[:15])} {after}",
             4: f"{before} {' '.join(sorted(words))} {after}", 5: f"{before} {MIT} {after} {MIT}"}
    found = made_up.table_of(find_licenses(made_up.documents(spark, texts)), "doc_id", "labels", "score", "spans")
    assert [found[i][0] for i in texts] == ["mit", "mit", "", "", "mit"]
    assert found[1][1] == 1.0 and 0.8 < found[2][1] < 1.0 and found[3][1] == 0.0
    start = len(before.split())
    assert [tuple(span) for span in found[1][2]] == [("mit", start, len(words))]
    assert [tuple(span) for span in found[2][2]] == [("mit", start, len(changed))]
    assert [span.start for span in found[5][2]] == [start, start + len(words) + 50]


def test_whole_license_texts(spark):
    """Each text in its usual layout: numbered conditions, a named holder, comment signs."""
    rng = random.Random(9)
    before, texts, labels = made_up.text(rng, 30), {}, []
    for text, label in LICENSE_TEXTS.items():
        laid_out = text.replace(" are met ", " are met:\n 1. ").replace("disclaimer redistributions", "disclaimer.\n 2. Redistributions")
        laid_out = laid_out.replace("the copyright holder nor", "Some Holder Inc nor").replace(" as is ", ' "AS IS" ').replace(" software ", " Software\n * ")
        texts[len(texts)] = f"{before} {laid_out} {before}"
        labels.append(label)
    found = find_licenses(made_up.documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.labels for row in found] == labels
    whole = [max(row.spans, key=lambda span: span.length) for row in found]
    assert [span.start for span in whole] == [30] * len(texts)
    assert all(span.length >= 0.95 * len(text.split()) for span, text in zip(whole, LICENSE_TEXTS))


def test_headers_of_source_files(spark):
    gpl = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
           "# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.\n")
    mpl = "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. {}. If a copy of the MPL was not distributed */"
    texts = {1: gpl.format(3), 2: gpl.format(2), 3: gpl.format(2).replace(", either", ";"), 4: gpl.format(1), 5: mpl.format("2.0"), 6: mpl.format("1.1"),
             7: gpl.format(3).replace("GNU General", "GNU Lesser General"), 8: gpl.format(3) + gpl.format(2)}
    found = made_up.table_of(find_licenses(made_up.documents(spark, texts)), "doc_id", "labels", "n_base")
    assert [found[i] for i in texts] == [("gpl-3", 0), ("gpl-2", 0), ("gpl-2", 0), ("", 0), ("mpl-2", 0), ("", 0), ("lgpl", 0), ("gpl-2,gpl-3", 0)]


def test_empty_table(spark):
    assert find_licenses(made_up.documents(spark, {})).count() == 0
