"""License notices in documents, found by diagonal voting.

Every word of a document is the start of a run of three; runs are joined with
their places in the license templates.  A copied notice leaves hits on one
diagonal, document place minus template place.  Hits are counted by diagonal;
an inserted or missing word shifts the rest of a notice to a neighbouring
diagonal, so diagonals close to each other are merged.  The spans that result
are compared with the template's words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.shingles import once, run_hashes, run_places, words_of
from linetally.llm.tables import materialize, read_corpus_table, small_enough

RUN = 3

#: Phrases that name a license by themselves, wherever they stand.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Other notices and the opening words of common licenses, with their labels.
NOTICES = {
    "gnu general public license version 3": "gpl-3",
    "gnu general public license version 2": "gpl-2",
    # Headers of source files; they end at the version and stay short, so that it is compared word for word.
    "gnu general public license as published by the free software foundation either version 3": "gpl-3",
    "gnu general public license as published by the free software foundation either version 2": "gpl-2",
    "gnu general public license as published by the free software foundation version 3": "gpl-3",
    "gnu general public license as published by the free software foundation version 2": "gpl-2",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl-3",
    "mozilla public license version 2 0": "mpl-2",
    "mozilla public license v 2 0": "mpl-2",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the "
    "license you may obtain a copy of the license at": "apache-2",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: Whole license texts and file headers, with their labels.
LICENSE_TEXTS = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions the above copyright notice "
    "and this permission notice shall be included in all copies or substantial portions of the software the software is "
    "provided as is without warranty of any kind express or implied including but not limited to the warranties of "
    "merchantability fitness for a particular purpose and noninfringement in no event shall the authors or copyright "
    "holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise "
    "arising from out of or in connection with the software or the use or other dealings in the software": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies the software is provided as "
    "is and the author disclaims all warranties with regard to this software including all implied warranties of "
    "merchantability and fitness in no event shall the author be liable for any special direct indirect or consequential "
    "damages or any damages whatsoever resulting from loss of use data or profits whether in an action of contract "
    "negligence or other tortious action arising out of or in connection with the use or performance of this software": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met redistributions of source code must retain the above copyright notice this list of "
    "conditions and the following disclaimer redistributions in binary form must reproduce the above copyright notice this "
    "list of conditions and the following disclaimer in the documentation and or other materials provided with the "
    "distribution neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission this software is provided by "
    "the copyright holders and contributors as is and any express or implied warranties including but not limited to the "
    "implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall the "
    "copyright holder or contributors be liable for any direct indirect incidental special exemplary or consequential "
    "damages including but not limited to procurement of substitute goods or services loss of use data or profits or "
    "business interruption however caused and on any theory of liability whether in contract strict liability or tort "
    "including negligence or otherwise arising in any way out of the use of this software even if advised of the "
    "possibility of such damage": "bsd",
    "this software is provided as is without any express or implied warranty in no event will the authors be held liable "
    "for any damages arising from the use of this software permission is granted to anyone to use this software for any "
    "purpose including commercial applications and to alter it and redistribute it freely subject to the following "
    "restrictions the origin of this software must not be misrepresented you must not claim that you wrote the original "
    "software if you use this software in a product an acknowledgment in the product documentation would be appreciated but "
    "is not required altered source versions must be plainly marked as such and must not be misrepresented as being the "
    "original software this notice may not be removed or altered from any source distribution": "zlib",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the "
    "license you may obtain a copy of the license at http www apache org licenses license 2 0 unless required by "
    "applicable law or agreed to in writing software distributed under the license is distributed on an as is basis "
    "without warranties or conditions of any kind either express or implied see the license for the specific language "
    "governing permissions and limitations under the license": "apache-2",
}

#: Diagonals up to this far apart belong to one notice.
DRIFT = 5
#: Templates of at least this many words may be found with changes; shorter ones must stand word for word.
LONG_TEMPLATE = 15
#: Share of a long template's words that its span must hold.
MIN_SHARE = 0.8
BROADCAST_DOCUMENTS = 200_000


def _templates(spark: SparkSession, base: dict[str, str], notices: dict[str, str]) -> DataFrame:
    rows = [(i, words.split(), label, i < len(base)) for i, (words, label) in enumerate([*base.items(), *notices.items()])]
    return spark.createDataFrame(rows, "template int, words array<string>, label string, base boolean")


def license_spans(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Candidate spans: doc_id, template, start, length and the share of the template's runs they hold."""
    places = templates.select("template", F.size("words").alias("size"), F.posexplode(run_hashes(F.col("words"), RUN)).alias("offset", "run"))
    hits = run_places(docs, RUN).join(F.broadcast(places), "run")
    votes = hits.groupBy("doc_id", "template", "size", (F.col("at") - F.col("offset")).alias("diagonal")).agg(
        F.count(F.lit(1)).alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"))
    exact = votes.where((F.col("size") < LONG_TEMPLATE) & (F.col("votes") >= F.col("size") - (RUN - 1)))
    exact = exact.select("doc_id", "template", F.col("diagonal").alias("start"), F.col("size").alias("length"), F.lit(1.0).alias("share"))

    # Long templates: each added or missing word moves the rest of a notice to a diagonal nearby.
    order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT, F.lit(True))
    long = votes.where(F.col("size") >= LONG_TEMPLATE).withColumn("new", apart.cast("int"))
    long = long.withColumn("span", F.sum("new").over(order)).groupBy("doc_id", "template", "size", "span").agg(
        F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
    long = long.select("doc_id", "template", F.col("first").alias("start"), (F.col("last") - F.col("first") + RUN).alias("length"),
                       F.least(F.lit(1.0), F.col("votes") / (F.col("size") - (RUN - 1))).alias("share"))
    return exact.union(long.where("share >= 0.5"))


def find_licenses(docs: DataFrame, base: dict[str, str] = BASE_PHRASES, notices: dict[str, str] = NOTICES | LICENSE_TEXTS) -> DataFrame:
    """One row per document with its license notices.

    Columns: doc_id, n_words; n_base, the places of base phrases, with the
    smallest and largest ``first_word`` and ``last_word`` where one starts
    (null without any); base_labels and labels (distinct, sorted,
    comma-joined); score, the share of the best notice that was found (0 to 1);
    and spans (template, start, length).  Null and empty texts have no words.
    Rows that share a doc_id are searched for the notices of all of them.
    """
    templates = _templates(docs.sparkSession, base, notices)
    spans = license_spans(docs, templates).join(F.broadcast(templates), "template")
    by_document = materialize(spans.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "length", "template", "words", "label", "base", "share")).alias("places")))

    def verify(words):
        def holds(p):
            found = F.slice(words, p["start"] + 1, p["length"])
            known = F.array_distinct(p["words"])
            near = F.size(F.array_intersect(found, known)) >= MIN_SHARE * F.size(known)
            return (p["start"] >= 0) & F.when(F.size(p["words"]) < LONG_TEMPLATE, found == p["words"]).otherwise(near)

        return F.struct(F.size(words).cast("long").alias("n_words"), F.array_sort(F.filter("places", holds)).alias("found"))

    rows = docs.select("doc_id", "text").join(small_enough(by_document, BROADCAST_DOCUMENTS), "doc_id", "left")
    rows = rows.select("doc_id", once(words_of(F.col("text")), verify).alias("r")).select(
        "doc_id", "r.n_words", F.coalesce("r.found", F.array().cast(_PLACES)).alias("found"))
    # Where a license stands in full, its opening is no notice of its own.
    inside = lambda p, q: ((p["label"] == q["label"]) & (p["length"] < q["length"]) & (p["start"] >= q["start"])
                           & (p["start"] + p["length"] <= q["start"] + q["length"]))
    rows = rows.withColumn("found", F.filter("found", lambda p: p["base"] | ~F.exists("found", lambda q: inside(p, q))))
    of_base = F.filter("found", lambda p: p["base"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    start = F.transform(of_base, lambda p: p["start"].cast("long"))
    return rows.select(
        "doc_id", "n_words", F.size(of_base).cast("long").alias("n_base"), F.array_min(start).alias("first_word"),
        F.array_max(start).alias("last_word"), labels(of_base).alias("base_labels"), labels("found").alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda p: p["share"])), F.lit(0.0)).alias("score"),
        F.transform("found", lambda p: F.struct(p["label"].alias("label"), p["start"].alias("start"), p["length"].alias("length"))).alias("spans"))


_PLACES = "array<struct<start:int,length:int,template:int,words:array<string>,label:string,base:boolean,share:double>>"


def scan_document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_licenses(read_corpus_table(spark, tables_dir, "documents"))
