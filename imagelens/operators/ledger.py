"""The rules of the processing ledger, which lets each distinct image be profiled only once.

An entry's key is the content hash of a readable image, or else the URI of the file that could not be read.
The ledger is always first narrowed to the arriving keys, so a day's arrivals scan it but do not shuffle it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, lit

from imagelens.functions.pixels import content_hash, is_readable
from imagelens.operators.feed import (
    PROVENANCE_COLUMNS,
    deduplicate_arrivals,
    with_dates,
)
from imagelens.operators.profile import with_statistics
from imagelens.plans.joins import prefilter_by_keys, lookup
from imagelens.plans.lineage import materialize
from imagelens.plans.ordering import collect_sorted_distinct
from imagelens.spec import CODE_VERSION, FORMAT_COLUMNS, MAX_ATTEMPTS, STATISTIC_COLUMNS

LEDGER_COLUMNS = (
    "ledger_key",
    "source_uris",
    "status",
    "last_error",
    "attempts",
    "code_version",
    "first_seen",
    "last_seen",
)

# The metadata that is kept per distinct content.
CONTENT_COLUMNS = (
    "content_hash",
    "n_arrivals",
    *PROVENANCE_COLUMNS,
    *FORMAT_COLUMNS,
    *STATISTIC_COLUMNS,
    "code_version",
)

_RETRYABLE = f"(status = 'failed' AND attempts < {MAX_ATTEMPTS})"
_UNREADABLE = "'unreadable'"
# Deliveries are ordered by time, and then by id.
_ARRIVAL_ORDER = "struct(arrived_at, arrival_id)"


def to_deliveries(arrivals: DataFrame) -> DataFrame:
    """What the ledger needs to know of each arrival, without its pixels."""
    hashed = arrivals.select(
        "arrival_id", "source_uri", "arrived_at", content_hash().alias("content_hash")
    )
    return hashed.distinct().selectExpr(
        "arrival_id",
        "source_uri",
        "arrived_at",
        "content_hash IS NOT NULL AS readable",
        "coalesce(content_hash, source_uri) AS ledger_key",
    )


def upsert_entries(
    ledger: DataFrame, delivered: DataFrame, dropped: DataFrame
) -> DataFrame:
    """The whole ledger after these `deliveries`, new entries included, without the `dropped` keys.

    Applying deliveries in several lots, in any order, ends in the same entries as applying them at once.
    """
    key = ["ledger_key"]
    events = delivered.unionByName(
        dropped.withColumn("dropped", lit(True)), allowMissingColumns=True
    )
    news = events.groupBy(*key).agg(
        expr("bool_or(dropped) AS dropped"),
        expr("bool_or(readable) AS readable"),
        expr("count(arrival_id) AS n_deliveries"),
        expr("min(arrived_at) AS earliest"),
        expr("max(arrived_at) AS latest"),
    )
    uris = collect_sorted_distinct(
        delivered.select(*key, "source_uri"), key, "source_uri", "delivered_uris"
    )
    news = materialize(news.join(uris, key, "left"))
    fresh = news.join(
        lookup(ledger.select(*key), news, key, "left_semi", wide=True), key, "left_anti"
    )
    fresh = fresh.selectExpr(
        "*", "delivered_uris AS source_uris", "'failed' AS status", "0 AS attempts"
    )
    entries = lookup(ledger, news, key, "left", wide=True).unionByName(
        fresh, allowMissingColumns=True
    )
    decoded = f"{_RETRYABLE} AND readable"
    failed = f"{_RETRYABLE} AND NOT readable"
    return entries.filter("dropped IS NULL").selectExpr(
        "ledger_key",
        "coalesce(sort_array(array_union(delivered_uris, source_uris)), source_uris) AS source_uris",
        f"if({decoded}, 'ok', status) AS status",
        f"if({failed}, {_UNREADABLE}, last_error) AS last_error",
        f"{_attempts_after(decoded, failed)} AS attempts",
        f"if({decoded}, {CODE_VERSION}, code_version) AS code_version",
        "least(first_seen, earliest) AS first_seen",
        "greatest(last_seen, latest) AS last_seen",
    )


def explode_source_uris(entries: DataFrame) -> DataFrame:
    """One row of (ledger_key, source_uri) for each URI of each entry."""
    return entries.select("ledger_key", explode("source_uris").alias("source_uri"))


def superseded_keys(uris: DataFrame) -> DataFrame:
    """The keys that rows of (ledger_key, source_uri) supersede: the URIs other than their own key, with repeats."""
    return uris.filter("source_uri != ledger_key").selectExpr(
        "source_uri AS ledger_key"
    )


def arrival_triage(arrivals: DataFrame, ledger: DataFrame) -> DataFrame:
    """Tell for each arrival whether it is new, a duplicate, a retry, or has exhausted its attempts."""
    delivered = materialize(to_deliveries(arrivals))
    entries = ledger.select("ledger_key", "status", "attempts")
    first_read = expr(f"min({_ARRIVAL_ORDER}) FILTER (WHERE readable) AS first_read")
    keys = materialize(delivered.groupBy("ledger_key").agg(first_read))
    known = lookup(entries, keys, ["ledger_key"], "left_semi")
    entered = lookup(delivered, keys.join(known, "ledger_key", "left"), ["ledger_key"])

    failed_now = delivered.filter("NOT readable").selectExpr(
        "source_uri", "false AS listed", f"{_ARRIVAL_ORDER} AS moment"
    )
    failed_before = entries.filter("status = 'failed'").selectExpr(
        "ledger_key AS source_uri", "true AS listed"
    )
    failures = (
        failed_now.unionByName(failed_before, allowMissingColumns=True)
        .groupBy("source_uri")
        .agg(
            expr("bool_or(listed) AS uri_failed"), expr("min(moment) AS first_failure")
        )
    )
    action = f"""CASE
        WHEN status = 'failed' AND attempts >= {MAX_ATTEMPTS} THEN 'exhausted'
        WHEN status = 'ok' OR (readable AND first_read < {_ARRIVAL_ORDER}) THEN 'duplicate'
        WHEN status = 'failed' OR uri_failed OR first_failure < {_ARRIVAL_ORDER} THEN 'retry'
        ELSE 'new' END"""
    return lookup(entered, failures, ["source_uri"], "left").selectExpr(
        "arrival_id", "source_uri", "readable", "ledger_key", f"{action} AS action"
    )


def failed_image_retry(ledger: DataFrame, arrivals: DataFrame) -> DataFrame:
    """What fresh deliveries, matched by URI or by content, make of each failed entry."""
    matches = to_deliveries(arrivals).selectExpr(
        "explode(array_distinct(array(source_uri, ledger_key))) AS matched_key",
        "if(readable, struct(arrived_at, arrival_id, ledger_key), NULL) AS decoded",
    )
    retries = matches.groupBy(col("matched_key").alias("ledger_key")).agg(
        expr("count(*) AS n_deliveries"), expr("min(decoded).ledger_key AS first_hash")
    )
    outcome = f"""CASE WHEN attempts >= {MAX_ATTEMPTS} THEN 'exhausted' WHEN n_deliveries = 0 THEN 'waiting'
        WHEN first_hash IS NOT NULL THEN 'recovered' ELSE 'failed_again' END"""
    entries = (
        ledger.filter("status = 'failed'")
        .join(retries, "ledger_key", "left")
        .fillna({"n_deliveries": 0})
    )
    recovered = "outcome = 'recovered'"
    failed = "outcome = 'failed_again'"
    return entries.withColumn("outcome", expr(outcome)).selectExpr(
        "ledger_key",
        "outcome",
        "n_deliveries",
        f"{_attempts_after(recovered, failed)} AS attempts",
        f"if({failed}, {_UNREADABLE}, last_error) AS last_error",
        f"if({recovered}, first_hash, NULL) AS content_hash",
    )


def terminal_hashes(ledger: DataFrame) -> DataFrame:
    """The keys, as `content_hash`, that need no further attempt because they are done or given up."""
    return ledger.filter(f"NOT {_RETRYABLE}").selectExpr("ledger_key AS content_hash")


def new_content_metadata(arrivals: DataFrame, known_hashes: DataFrame) -> DataFrame:
    """Metadata for each readable content that is not yet known, with the provenance of its earliest arrival.

    The contents are chosen by hash alone. Only their earliest arrivals are then read again and profiled.
    """
    contents = materialize(
        to_deliveries(arrivals.filter(is_readable()))
        .groupBy(col("ledger_key").alias("content_hash"))
        .agg(
            expr("count(*) AS n_arrivals"),
            expr(f"min({_ARRIVAL_ORDER}).arrival_id AS arrival_id"),
        )
    )
    known = lookup(known_hashes, contents, ["content_hash"], "left_semi", wide=True)
    unknown = contents.join(known, "content_hash", "left_anti")
    earliest = lookup(with_dates(arrivals), unknown, ["arrival_id"], wide=True)
    profiled = deduplicate_arrivals(with_statistics(earliest))
    return profiled.withColumn("code_version", lit(CODE_VERSION)).select(
        *CONTENT_COLUMNS
    )


def recomputed_metadata(ledger: DataFrame, images: DataFrame) -> DataFrame:
    """Profile the entries made by older code again, where their pixels are still among `images`."""
    stale = ledger.filter(
        f"status = 'ok' AND (code_version IS NULL OR code_version < {CODE_VERSION})"
    )
    # For a key that might be null, the join would add a filter that hashes every image a second time.
    key = coalesce(content_hash(), lit("")).alias("ledger_key")
    hashed = images.filter(is_readable()).select(key, *FORMAT_COLUMNS, "pixels")
    # The join below is exact, so a rough choice will do here, and no pixel is shuffled.
    found = prefilter_by_keys(hashed, stale, ["ledger_key"])
    profiles = with_statistics(found).drop("pixels").dropDuplicates(["ledger_key"])
    return stale.join(profiles, "ledger_key", "left").selectExpr(
        "ledger_key",
        "code_version AS old_version",
        "dtype IS NOT NULL AS recomputed",
        f"if(dtype IS NOT NULL, {CODE_VERSION}, code_version) AS code_version",
        *FORMAT_COLUMNS,
        *STATISTIC_COLUMNS,
    )


def _attempts_after(decoded: str, failed: str) -> str:
    """Decoding takes one attempt. Failing takes one per delivery, up to the cap."""
    return f"""CASE WHEN {decoded} THEN attempts + 1
        WHEN {failed} THEN int(least(attempts + n_deliveries, {MAX_ATTEMPTS})) ELSE attempts END"""
