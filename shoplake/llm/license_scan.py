"""License notices in documents, with DataFrame functions only.

Two ways complement each other.  Exact phrases are found with their places.
Known notices are found in any run of words, up to twice as long as the notice,
that holds enough of its words, however the text is broken into lines.  This is a
set join: words are ordered from the corpus's rarest to its most frequent, and
only runs around one of a notice's first, rarest words are compared with it, since
a run without any of these can't reach the threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

#: Phrases whose words stand next to each other, and their license.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Lines that licenses or their notices are known by, and their license.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "redistribution and use in source and binary forms with or without": "bsd",
    "under the terms of the gnu general public license": "gpl",
    "licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the gnu general public license version 2": "gpl-2",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "licensed under cc by nc 4 0": "cc-by-nc",
}


def _any_of(words: list[str]) -> str:
    """A pattern for any of the words or phrases, in either letter case."""
    options = "|".join(w.replace(" ", f"{_GAP}+") for w in words)
    return f"(?i)(?<!{_WORD})(?:{options})(?!{_WORD})"


def _lower(words: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.transform(words, lambda w: F.translate(w, upper, upper.lower()))


def word_order(texts: DataFrame, notices: dict[str, str]) -> list[str]:
    """The notices' words, from the rarest to the most frequent in all texts."""
    wanted = sorted({w for notice in notices for w in notice.split()})
    words = texts.select(F.explode(F.split(F.lower(texts[0]), f"{_GAP}+")).alias("w"))
    counts = words.where(F.col("w").isin(wanted)).groupBy("w").count().collect()
    seen = {r.w: r["count"] for r in counts}  # one row per notice word at most
    return sorted(wanted, key=lambda w: (seen.get(w, 0), w))


def match_notices(
    documents: DataFrame, notices: dict[str, str], threshold: float, order: list[str]
) -> DataFrame:
    """(k, h, label, share): notices of which a run of words in text ``t`` holds enough."""
    spark = documents.sparkSession
    rank = {w: i for i, w in enumerate(order)}
    index, first_words = [], set()
    for notice, label in notices.items():
        words = sorted({rank[w] for w in notice.split()})
        needed = math.ceil(threshold * len(words) - 1e-9)
        for word in words[: len(words) - needed + 1]:
            first_words.add(order[word])
            index.append((word, label, words, needed, 2 * len(notice.split())))
    prefixes = spark.createDataFrame(
        index, "word int, label string, notice array<int>, needed int, length int"
    )
    longest = max(length for *_, length in index)
    rare = _any_of(sorted(first_words))
    ranks = F.create_map(*(F.lit(x) for pair in rank.items() for x in pair))

    def around(words: Column) -> Column:
        """The words around each first word, and how many of them stand before it."""
        places = F.filter(
            F.sequence(F.lit(0), F.size(words) - 1),
            lambda i: F.get(words, i).isin([rank[w] for w in first_words]),
        )
        return F.transform(places, lambda i: F.struct(
            F.get(words, i).alias("word"), F.least(i, F.lit(longest - 1)).alias("before"),
            F.slice(words, F.greatest(i - longest + 2, F.lit(1)),
                    F.least(i, F.lit(longest - 1)) + longest).alias("words"),
        ))

    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.transform(
        F.regexp_extract_all(F.translate("t", upper, upper.lower()), F.lit(f"{_WORD}+"), 0),
        lambda w: F.coalesce(ranks[w], F.lit(-1)),
    )
    # As the only element of an array, a text's words are found once, not once for each place.
    runs = (
        documents.where(F.col("t").rlike(rare))
        .select("k", "h", F.explode(F.flatten(F.transform(F.array(words), around))).alias("run"))
        .select("k", "h", "run.*")
    )
    starts = F.sequence(F.greatest(F.col("before") - F.col("length") + 1, F.lit(0)), F.col("before"))
    common = F.array_max(F.transform(starts, lambda start: F.size(
        F.array_intersect(F.slice("words", start + 1, F.col("length")), "notice"))))
    # The notices are a short fixed list, so their side is small whatever the corpus.
    return (
        runs.join(F.broadcast(prefixes), "word")
        .where(F.size(F.array_intersect("words", "notice")) >= F.col("needed"))
        .withColumn("common", common)
        .where(F.col("common") >= F.col("needed"))
        .select("k", "h", "label", (F.col("common") / F.size("notice")).alias("share"))
    )


def scan_licenses(
    documents: DataFrame, phrases: dict[str, str] | None = None,
    notices: dict[str, str] | None = None, threshold: float = 0.9,
    key: str = "doc_id", column: str = "text",
) -> DataFrame:
    """One row per row of ``documents`` with the licenses it names.

    Returns the key, ``n_words``, ``n_base`` (places where a phrase stands),
    ``first_word`` and ``last_word`` (smallest and largest word number at which
    one starts, or null), ``base_labels`` (licenses of the phrases), ``labels``
    (those and the licenses of notices of which a run of at most twice as many
    words holds at least ``threshold`` of the distinct words) and ``score``: the largest such share,
    1 for a phrase, else 0.

    Null texts count as empty: no words and labels.  Repeated rows get equal
    results, and other columns are ignored.
    """
    phrases, notices = phrases or PHRASES, notices or NOTICES
    texts = documents.select(
        F.col(key).alias("k"), F.coalesce(column, F.lit("")).alias("t")
    ).withColumn("h", F.xxhash64("t"))
    order = word_order(texts.select("t"), notices)
    found = (
        match_notices(texts, notices, threshold, order)
        .groupBy("k", "h")
        .agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
        .withColumnsRenamed({"k": "_k", "h": "_h"})
    )
    named = F.col("t").rlike(_any_of(list(phrases)))
    words = F.when(named, _lower(F.regexp_extract_all("t", F.lit(f"{_WORD}+"), 0)))
    rows = texts.select(
        "k", "h", F.regexp_count("t", F.lit(f"{_WORD}+")).cast("long").alias("n_words"),
        words.alias("words"),
    )
    starts = {phrase: _phrase_starts(F.col("words"), phrase.split()) for phrase in phrases}
    rows = rows.select("k", "h", "n_words", *(
        F.when(F.col("words").isNotNull(), s).otherwise(F.array().cast("array<int>")).alias(f"_{i}")
        for i, s in enumerate(starts.values())
    ))
    columns = [F.col(f"_{i}") for i in range(len(phrases))]
    labels = F.array_compact(F.array(*(
        F.when(F.size(c) > 0, F.lit(label))
        for c, label in zip(columns, phrases.values(), strict=True)
    )))
    rows = rows.select("k", "h", "n_words", F.concat(*columns).alias("at"), labels.alias("base"))
    more = F.coalesce("more", F.array().cast("array<string>"))
    return rows.join(
        found, F.col("k").eqNullSafe(F.col("_k")) & (F.col("h") == F.col("_h")), "left"
    ).select(
        F.col("k").alias(key), "n_words", F.size("at").cast("long").alias("n_base"),
        F.array_min("at").cast("long").alias("first_word"),
        F.array_max("at").cast("long").alias("last_word"),
        _listed(F.col("base")).alias("base_labels"),
        _listed(F.concat("base", more)).alias("labels"),
        F.when(F.size("at") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def _phrase_starts(words: Column, phrase: list[str]) -> Column:
    """Numbers of the words at which the phrase begins."""
    def here(i: Column) -> Column:
        same = [F.get(words, i + n) == w for n, w in enumerate(phrase)]
        both = same[0]
        for s in same[1:]:
            both = both & s
        return F.coalesce(both, F.lit(False))

    return F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)


def _listed(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
