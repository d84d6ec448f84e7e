"""Secrets in documents, with DataFrame functions only.

Assigned passwords, cloud access keys and long hexadecimal strings are always
reported.  Looser shapes, such as service tokens, are reported only when they
look live: the owners that hold each candidate's hash are counted over the whole
corpus.  A value that many owners carry is an example copied from documentation;
one that stays with its owner is a secret, however many documents repeat it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.session import scratch_path

_NAMES = "password|passwd|secret|token|api_?key"
_VALUE = "[A-Za-z0-9+/_.=-]"
_ASSIGN = rf"""(?i:{_NAMES})["']?\x20*[:=]\x20*["']?({_VALUE}+)"""

#: Kinds that are always reported: what to find, and the group that must be long enough.
BASE = {
    "assign": (_ASSIGN, 1, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    # Longest runs only, so the shorter ones that would be dropped are never built.
    "hex": ("[0-9a-f]{24,}+", 0, 24),
}
_KEY_LABEL = "(?:[A-Z0-9]+ ){0,4}PRIVATE KEY(?: BLOCK)?"
#: Shapes of service tokens, signed web tokens and private keys.  Tokens start a word
#: and hold a digit or capital after their prefix, unlike "task-specific-fine-tuning".
LOOSE = {
    "service": (
        r"(?<![A-Za-z0-9])(?:gh[oprsu]_|github_pat_|xox[abprs]-|sk_live_|sk-|AIza|glpat-|npm_)"
        r"(?=[a-z_-]*+[A-Z0-9])[A-Za-z0-9_-]{16,}+",
        0, 20,
    ),
    "signed": (r"(?<![A-Za-z0-9])eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+", 0, 30),
    # The body ends at the next five dashes, so an unfinished block isn't searched to the text's end.
    "private": (
        rf"-----BEGIN {_KEY_LABEL}-----[^-]*+(?:-(?!----)[^-]*+)*+-----END {_KEY_LABEL}-----", 0, 60,
    ),
}
#: Texts without any of these strings can't hold what the patterns above look for.
_NAME_PARTS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_LOOSE_PARTS = (
    "gho_", "ghp_", "ghr_", "ghs_", "ghu_", "github_pat_", "xox", "sk_live_", "sk-", "AIza",
    "glpat-", "npm_", "eyJ", "PRIVATE KEY",
)
MASK = "[SECRET]"
_ASSIGN_LONG = rf"""((?i:{_NAMES})["']?\x20*[:=]\x20*["']?){_VALUE}{{6,}}+"""

_SPANS = "array<struct<start:int,rank:int,kind:string,end:int,hash:string,value:string>>"


def _suspect(text: Column) -> Column:
    """Whether a text may hold a secret; plain string searches come before patterns."""
    def holds(column: Column, parts: tuple[str, ...]) -> Column:
        found = F.contains(column, F.lit(parts[0]))
        for part in parts[1:]:
            found = found | F.contains(column, F.lit(part))
        return found

    loose = "|".join(pattern for pattern, _, _ in LOOSE.values())
    return (
        (holds(F.lower(text), _NAME_PARTS) & text.rlike(_ASSIGN))
        | F.contains(text, F.lit("AKIA"))
        | (holds(text, _LOOSE_PARTS) & text.rlike(loose))
        | text.rlike("[0-9a-f]{24}")
    )


def _spans(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches from left to right with their places in characters.

    Splitting a text at the matches gives what stands between them, so adding
    up the lengths of both gives every match's place.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("between"),
        F.regexp_extract_all(text, F.lit(f"({pattern})"), 1).alias("match"),
        F.regexp_extract_all(text, F.lit(f"({pattern})"), group + 1).alias("value"),
    )
    parts = F.filter(parts, lambda p: p["match"].isNotNull())
    keep = kind in LOOSE  # base kinds are masked by pattern, so their values aren't stored

    def add(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["between"])
        end = start + F.length(p["match"])
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
            end.alias("end"), F.sha2(p["value"], 256).alias("hash"),
            F.when(F.lit(keep), p["value"]).alias("value"),
        )
        found = F.when(
            F.length(p["value"]) >= least, F.concat(state["found"], F.array(span))
        ).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found")).cast(f"struct<at:int,found:{_SPANS}>")

    start = F.struct(F.lit(0).alias("at"), F.array().alias("found"))
    return F.aggregate(parts, start.cast(f"struct<at:int,found:{_SPANS}>"), add, lambda s: s["found"])


def _find(text: Column, kinds: dict[str, tuple[str, int, int]], first_rank: int) -> Column:
    found = [_spans(text, first_rank + i, k, *how) for i, (k, how) in enumerate(kinds.items())]
    return F.array_sort(F.concat(*found))


def _joined(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def scan_secrets(
    documents: DataFrame, key: str = "doc_id", column: str = "text",
    owner: str = "source", repository: str | None = None, most_owners: int = 2,
) -> DataFrame:
    """One row per row of ``documents`` with the secrets in its text.

    Returns the key; ``n_assign``, ``n_access`` and ``n_hex``; ``base_sha256``
    over the spans of these kinds; ``spans``, which adds live-looking service
    and signed tokens and private key blocks; ``n_live``, how many of all spans look live;
    ``n_repositories`` and ``n_owners`` that hold the most widely copied of its values;
    and ``loose_values``, the tokens beyond the base kinds.  A span is
    ``kind:start:end`` in characters, by start and then kind, comma-joined.

    A candidate looks live if at most ``most_owners`` owners hold it, in however many
    repositories.  Without a ``repository`` column each row is one.  Null owners and
    repositories aren't counted.  A null text counts as empty.  Repeated rows get equal results,
    and other columns are ignored.
    """
    texts = documents.select(
        F.col(key).alias("k"), F.coalesce(column, F.lit("")).alias("t"),
        F.col(owner).cast("string").alias("owner"),
        F.col(repository or key).cast("string").alias("repository"),
    ).withColumn("h", F.xxhash64("t"))
    # Few texts are suspect.  What they hold is found once and read several times.
    path = scratch_path(documents.sparkSession, "secret_candidates")
    texts.where(_suspect(F.col("t"))).select(
        "k", "h", "owner", "repository",
        _find(F.col("t"), BASE, 0).alias("base"), _find(F.col("t"), LOOSE, len(BASE)).alias("loose"),
    ).write.parquet(path)
    found = documents.sparkSession.read.parquet(path)

    held = found.select("k", "h", "owner", "repository", F.explode(F.concat("base", "loose")).alias("s"))
    # Partly counted before the shuffle: a value on a third of all rows is a few rows per task.
    holders = held.groupBy("s.hash").agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    live_spans = (
        held.select("k", "h", "s", "s.hash").join(holders, "hash")
        .groupBy("k", "h").agg(
            F.collect_set(F.when(F.col("owners") <= most_owners, F.col("s"))).alias("live"),
            F.max("owners").alias("n_owners"), F.max("repositories").alias("n_repositories"),
        )
        .withColumnsRenamed({"k": "_k", "h": "_h"})
    )
    same_text = F.col("k").eqNullSafe(F.col("_k")) & (F.col("h") == F.col("_h"))
    none = F.array().cast(_SPANS)
    # An assignment may end in a key block's first line; the block is still reported whole.
    apart = F.filter("loose", lambda s: F.array_contains("live", s) & (_is("private")(s) | ~F.exists(
        "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))))
    secrets = (
        found.dropDuplicates(["k", "h"]).join(live_spans, same_text, "left")
        .withColumn("more", F.when(F.col("live").isNull(), none).otherwise(apart))
        .select(
            F.col("k").alias("_k"), F.col("h").alias("_h"), "base",
            F.array_sort(F.concat("base", "more")).alias("all"),
            F.size(F.coalesce("live", none)).alias("n_live"), "n_repositories", "n_owners",
            F.transform("more", lambda s: s["value"]).alias("values"),
        )
    )
    base = F.coalesce("base", none)
    return texts.select("k", "h").join(secrets, same_text, "left").select(
        F.col("k").alias(key),
        *(F.size(F.filter(base, _is(kind))).cast("long").alias(f"n_{kind}") for kind in BASE),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.coalesce("all", none)).alias("spans"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_live", "n_repositories", "n_owners")),
        F.coalesce("values", F.array().cast("array<string>")).alias("loose_values"),
        F.col("h").alias("text_hash"),
    )


def _is(kind: str):
    return lambda span: span["kind"] == kind


def mask_secrets(documents: DataFrame, key: str = "doc_id", column: str = "text", **how) -> DataFrame:
    """``documents`` with every reported secret's value replaced by ``MASK``.

    All rows and columns stay; texts without secrets are unchanged.  ``how`` is
    passed to :func:`scan_secrets`.
    """
    taken = {c.lower() for c in documents.columns}
    own_key, own_hash, values = (
        next(n for n in (f"_{name}{i or ''}" for i in range(len(taken) + 1)) if n not in taken)
        for name in ("key", "hash", "values")
    )
    found = (
        scan_secrets(documents, key, column, **how).where("spans != ''")
        .select(F.col(key).alias(own_key), F.col("text_hash").alias(own_hash),
                F.col("loose_values").alias(values))
        .dropDuplicates([own_key, own_hash])
    )
    text = F.col(column)
    # Key blocks go first, while no other pattern has changed a part of them.
    keys = F.filter(values, lambda value: F.startswith(value, F.lit("-----BEGIN")))
    masked = F.aggregate(keys, text, lambda t, value: F.replace(t, value, F.lit(MASK)))
    masked = F.regexp_replace(masked, F.lit(_ASSIGN_LONG), F.lit(f"$1{MASK}"))
    masked = F.regexp_replace(masked, "AKIA[A-Z0-9]{16,}+|[0-9a-f]{24,}+", MASK)
    masked = F.aggregate(values, masked, lambda t, value: F.replace(t, value, F.lit(MASK)))
    same = F.col(key).eqNullSafe(F.col(own_key)) & (F.xxhash64(text) == F.col(own_hash))
    return documents.join(found, same, "left").withColumn(
        column, F.when(F.col(own_hash).isNull(), text).otherwise(masked)
    ).select(*documents.columns)
