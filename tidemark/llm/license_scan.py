"""Find license names and notices in documents by diagonal voting, in DataFrame operations only.

Every run of k words of a text is hashed and joined to the places of the same run in the
license templates. A hit at word ``p`` of the text and word ``q`` of a template votes for the
diagonal ``p - q``: the word at which the template would begin. An unchanged copy puts all its
votes on one diagonal. A word added or left out moves the rest to a neighbouring diagonal, so
neighbours are merged before a span is judged by its share of the template's runs.

There are two kinds of templates. Phrases are short and count only if every run is there, so
each place where they stand is one diagonal. Notices are whole sentences, found by longer runs
even if some words differ.

The templates are a fixed table of some hundred rows, broadcast to all tasks. Texts are read
once and never shuffled: only hits and one row per document are.

A null text has no words. Rows that repeat an id are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import table

#: What stands between words, in lower case: ASCII characters other than letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Names whose every place is counted: label and words.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
#: Names that only add a label.
VARIANTS = (
    ("agpl", "gnu affero general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("gpl-3.0", "gnu general public license version 3"),
    ("gpl-2.0", "gnu general public license version 2"),
    ("apache-2.0", "apache license version 2 0"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nd", "cc by nd"),
    ("mpl", "mozilla public license"),
    ("bsd", "bsd license"),
    ("isc", "isc license"),
)
#: Opening sentences of published license notices: label and words.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
)

#: Words in a run, for phrases and for notices.
SHORT, LONG = 2, 3
#: Diagonals of a notice that lie at most this far apart belong to one copy.
DRIFT = 3
#: Share of a notice's runs that a copy must hold.
LEAST_SHARE = 0.6
#: What a hit carries of its template.
TEMPLATE = ("template", "label", "counted", "runs", "drift", "least")


def words(text: Column) -> Column:
    """The words of a text in lower case. Characters beyond ASCII belong to words."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN), "")


def with_runs(df: DataFrame) -> DataFrame:
    """One row per word of the column ``words``: its ``place`` and the hashes of the ``short`` and ``long`` run that begin there.

    A row without words is kept, with null in their stead. Runs are cut short by the text's end.
    """
    shifted = F.arrays_zip(*(F.slice("words", n + 1, F.size("words")).alias(f"w{n}") for n in range(LONG)))
    run = lambda k: F.xxhash64(F.lit(k), *(F.col(f"next.w{n}") for n in range(k)))
    others = [c for c in df.columns if c != "words"]
    return df.select(*others, F.posexplode_outer(shifted).alias("place", "next")).select(*others, "place", run(SHORT).alias("short"), run(LONG).alias("long"))


def template_hits(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """For every short and every long run of the templates, the places where it stands.

    A hit names the template, its label, whether its places are counted, its number of runs,
    the place of this run in it, how far its diagonals may lie apart and the share of runs that a copy must hold.
    """
    kinds = [(label, text, True, SHORT, 0, 1.0) for label, text in PHRASES]
    kinds += [(label, text, False, SHORT, 0, 1.0) for label, text in VARIANTS]
    kinds += [(label, text, False, LONG, DRIFT, LEAST_SHARE) for label, text in NOTICES]
    ddl = "template int, label string, text string, counted boolean, k int, drift int, least double"
    templates = spark.createDataFrame([(n, *kind) for n, kind in enumerate(kinds)], ddl)
    runs = with_runs(templates.withColumn("words", words(F.col("text"))).withColumn("runs", F.size("words") - F.col("k") + 1)).where("place < runs")
    hit = F.struct(*TEMPLATE, F.col("place").alias("at"))
    by_run = lambda k, run: runs.where(F.col("k") == k).groupBy(F.col(run).alias(f"{run}_run")).agg(F.collect_list(hit).alias(f"{run}_hits"))
    return by_run(SHORT, "short"), by_run(LONG, "long")


def find_spans(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The template copies in every document, and one row without a template per document.

    Columns: ``key``, which tells documents apart, the id, ``n_words``, ``template``, ``label``,
    ``counted``, ``start`` (the word at which the copy begins), ``share`` (of the template's runs)
    and whether that is enough, ``fits``.
    """
    short, long = template_hits(documents.sparkSession)
    texts = documents.select(F.monotonically_increasing_id().alias("key"), F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
    places = with_runs(texts.withColumn("n_words", F.size("words").cast("long")))
    joined = places.join(F.broadcast(short), F.col("short") == F.col("short_run"), "left").join(F.broadcast(long), F.col("long") == F.col("long_run"), "left")
    found = joined.where("short_hits is not null or long_hits is not null or place is null or place = 0")
    none = F.array().cast(short.schema["short_hits"].dataType)
    # The first word's row also stands for the document, with or without a hit.
    stand_in = F.when(F.coalesce("place", F.lit(0)) == 0, F.array(F.lit(None).cast(short.schema["short_hits"].dataType.elementType))).otherwise(none)
    hits = found.select("key", "id", "n_words", "place", F.explode(F.concat(F.coalesce("short_hits", none), F.coalesce("long_hits", none), stand_in)).alias("hit"))
    document = ["key", "id", "n_words"]
    votes = (
        hits.select(*document, *(F.col(f"hit.{c}").alias(c) for c in TEMPLATE), (F.col("place") - F.col("hit.at")).cast("long").alias("diagonal"))
        .groupBy(*document, *TEMPLATE, "diagonal")
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    by_diagonal = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > F.col("drift"), F.lit(True))
    spans = votes.withColumn("apart", apart.cast("long")).withColumn("span", F.sum("apart").over(by_diagonal))
    merged = spans.groupBy(*document, *TEMPLATE, "span").agg(F.min("diagonal").alias("start"), F.sum("votes").alias("votes"))
    share = F.when(F.col("votes") > F.col("runs"), 1.0).otherwise(F.col("votes") / F.col("runs"))
    return merged.select(*document, "template", "label", "counted", "start", share.alias("share"), (share >= F.col("least")).alias("fits"))


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its words, the places of counted phrases, all labels, and the best share that any template reached."""
    spans = find_spans(documents, id_col, text_col)
    base = F.col("counted") & F.col("fits")
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return spans.groupBy("key", "id", "n_words").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("fits")).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    ).select(F.col("id").alias(id_col), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses named in every document."""
    return scan_licenses(table(spark, data_dir, "documents"))
