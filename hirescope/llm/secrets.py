"""Secrets in text, judged by who else owns them.

Patterns find what is written like a secret, but many such values are harmless.  So
the corpus is asked: each value is counted over distinct repositories and owners.
Examples from manuals and public keys are copied widely; a live credential stays
with its owner and a few forks or mirrors.

Everything runs as SQL expressions.  Texts are read once and leave only places and
hashes of values.  Values are counted per owner before they are counted over owners,
so one that fills a third of the corpus is reduced inside each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.session import cut_lineage

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: What is a secret by its form alone, whoever else has it.
FORMS = {"assign": ASSIGNED, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
#: What is one only if few others have it: random-looking keys, logins inside addresses, private keys.
CANDIDATES = {
    "key": r"[A-Za-z0-9+/_-]{20,}",
    "login": r"(?<=://)[^\x00-\x20/?#@:]{1,64}:[^\x00-\x20/?#@]{6,100}(?=@)",
    "private": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]{40,}",
}
KINDS = [*FORMS, *CANDIDATES]
LEAST_ASSIGNED = 6
MOST_KEY = 200
#: A live credential has at most so many owners and stands in at most so many repositories.
MOST_OWNERS = 3
MOST_REPOSITORIES = 30


def looks_random(value: Column) -> Column:
    """Whether letters and digits alternate as often as in keys; paths, dates and words do not."""
    turns = F.regexp_count(value, F.lit("(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]"))
    return (F.length(value) <= MOST_KEY) & (8 * turns >= F.length(value))


def hits(text: Column, kind: str) -> Column:
    """All matches of a kind from left to right: ``kind, turn, gap, length, value, fits``.

    ``gap`` is the number of characters since the match before, ``value`` the hash of
    the secret itself, and ``fits`` tells whether it is long or random enough.
    """
    pattern = (FORMS | CANDIDATES)[kind]
    secret = lambda match: F.regexp_extract(match, pattern, 2) if kind == "assign" else match
    fits = {"assign": lambda value: F.length(value) >= LEAST_ASSIGNED, "key": looks_random}.get(kind, lambda value: F.lit(True))

    def listed(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        hit = lambda pair, turn: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            turn.alias("turn"),
            F.length(pair["gap"]).alias("gap"),
            F.length(pair["match"]).alias("length"),
            F.xxhash64(secret(pair["match"])).alias("value"),
            fits(secret(pair["match"])).alias("fits"),
        )
        pairs = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(found)).alias("gap"), found.alias("match"))
        return F.when(F.size(found) > 0, F.transform(pairs, hit))

    # A list of one, so that the matches are worked out once.
    return F.transform(F.array(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), listed)[0]


def scan(docs: DataFrame, owner: str, repository: str | None) -> DataFrame:
    """``row, doc_id, owner, repository, hits`` of every document, written to the shared folder."""
    text = F.coalesce("text", F.lit(""))
    row = F.monotonically_increasing_id()
    found = F.flatten(F.array_compact(F.array(*[hits(text, kind) for kind in KINDS])))
    place = F.col(repository).cast("string") if repository else row.cast("string")
    return cut_lineage(docs.select(row.alias("row"), "doc_id", F.col(owner).alias("owner"), place.alias("repository"), found.alias("hits")), "secret-hits")


def placed(scanned: DataFrame) -> DataFrame:
    """One row per hit that fits, with its ``start`` and ``end`` in characters."""
    each = scanned.select("row", "owner", "repository", F.explode("hits").alias("hit")).select("row", "owner", "repository", "hit.*")
    so_far = Window.partitionBy("row", "kind").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return each.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far)).withColumn("start", F.col("end") - F.col("length")).where("fits")


def ownership(found: DataFrame) -> DataFrame:
    """``value, owners, repositories``: in how many distinct ones each value occurs; null is one of them."""
    per_owner = found.select("value", "owner", "repository").distinct().groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n"))
    return per_owner.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories"))


def find_secrets(
    docs: DataFrame, owner: str = "source", repository: str | None = None, most_owners: int = MOST_OWNERS, most_repositories: int = MOST_REPOSITORIES
) -> DataFrame:
    """All secrets of every document, with those who share them.

    Returns ``doc_id`` and ``secrets``, a list of ``start, kind, end, owners,
    repositories, live`` in order of place; ``kind`` is a number in ``KINDS``, places
    count characters.  Secrets by form are always listed, and ``live`` tells whether
    few enough share the value.  Other candidates are listed only if live and apart
    from all secrets by form.  ``repository`` names the column of repositories; without
    it every document is one.  One row per row of ``docs``, repeated ids included; null
    and empty texts have an empty list.  Other columns are ignored.
    """
    scanned = scan(docs, owner, repository)
    found = placed(scanned)
    by_form = F.col("kind") < len(FORMS)
    ordered = Window.partitionBy("row").orderBy("start")
    before = F.max(F.when(by_form, F.col("end"))).over(ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.min(F.when(by_form, F.col("start"))).over(ordered.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    apart = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    live = (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)
    judged = found.withColumn("apart", apart).where(by_form | F.col("apart")).join(ownership(found), "value").withColumn("live", live)
    secret = F.struct(*[F.col(name).cast("int").alias(name) for name in ("start", "kind", "end")], "owners", "repositories", "live")
    listed = judged.where(by_form | F.col("live")).groupBy("row").agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    none = F.array().cast("array<struct<start: int, kind: int, end: int, owners: bigint, repositories: bigint, live: boolean>>")
    return scanned.select("row", "doc_id").join(listed, "row", "left").select("doc_id", F.coalesce("secrets", none).alias("secrets"))
