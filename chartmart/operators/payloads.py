"""Landed chart responses: parse, classify, unnest, cut to the chart size, flatten and gate.

A response body is parsed once with a declared schema. Everything per payload (kind, item count,
gate verdict) is computed with array functions on that one row, so gating needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from chartmart.functions.dates import release_date, release_outcome
from chartmart.operators.joins import counted_broadcast
from chartmart.schemas import CHART_PAGE, ITEM

# Gate reasons, in the order the checks run; the first failing check names the rejection.
REJECT_REASONS = ("malformed", "unknown_chart", "null_key", "wrong_size", "duplicate_id")

# A body is parsed as a field of an object that ends with a mark: only a body that is one whole JSON value lets the
# parser reach the mark, so text after the value or a second value in the same file is noticed.
WHOLE_BODY = StructType([StructField("page", CHART_PAGE), StructField("end", BooleanType())])
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_payloads(payloads: DataFrame, keep_body: bool = False) -> DataFrame:
    """Parse each body and classify it as 'page', 'error', 'other' or 'unreadable'.

    Adds ``doc`` (the parsed page), ``kind``, ``parsed`` (valid JSON object), ``error_status``,
    ``total`` and ``item_count``. A body that holds more than one value, or a value and other text, is unreadable.
    Items count whatever they hold; one that isn't an object has no track.
    """
    body = F.col("body")
    whole = F.from_json(F.concat(F.lit('{"page":'), body, F.lit(',"end":true}')), WHOLE_BODY, STRICT_JSON)
    staged = payloads.select("*", F.json_object_keys(body).alias("_keys"), whole.alias("_whole"))
    one_value = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    valid = F.coalesce(F.col("_whole.end") & one_value, F.lit(False))
    is_object = valid & F.col("_keys").isNotNull()
    # The declared schema gives no items at all if one of them isn't an object; those few are read one by one.
    each = F.transform(F.from_json(F.get_json_object(body, "$.items"), "array<string>"), lambda item: F.from_json(item, ITEM))
    staged = staged.select("*", valid.alias("_valid"), is_object.alias("_object"),
                           F.when(is_object, F.coalesce("_whole.page.items", each)).alias("_items"))
    has_error = F.col("_object") & F.array_contains("_keys", "error")
    is_page = F.col("_object") & ~has_error & F.col("_items").isNotNull()
    kind = (F.when(has_error, F.lit("error"))
            .when(is_page, F.lit("page"))
            .when(F.col("_valid"), F.lit("other"))
            .otherwise(F.lit("unreadable")))
    return staged.select(
        *[c for c in payloads.columns if keep_body or c != "body"],
        F.struct(F.col("_items").alias("items")).alias("doc"),
        kind.alias("kind"),
        F.col("_object").alias("parsed"),
        F.when(has_error, F.col("_whole.page.error.status")).alias("error_status"),
        F.when(is_page, F.col("_whole.page.total")).alias("total"),
        F.size("_items").alias("item_count"),
    )


def payload_kinds(payloads: DataFrame) -> DataFrame:
    return parse_payloads(payloads).select("payload_id", "kind", "error_status", "total")


def payload_scan(payloads: DataFrame) -> DataFrame:
    return parse_payloads(payloads).select(
        "payload_id", "chart_id", "run_date", "landed_at", "parsed",
        F.col("item_count").cast("int").alias("item_count"))


def explode_items(pages: DataFrame, items: Column, extra: list[str]) -> DataFrame:
    """One row per array element with its 1-based position; empty arrays give no rows."""
    return pages.select(*extra, F.posexplode(items).alias("pos0", "item")).select(
        *extra, (F.col("pos0") + 1).cast("int").alias("position"), "item")


def chart_items(payloads: DataFrame) -> DataFrame:
    """Every item of every chart page, also beyond the chart size."""
    pages = parse_payloads(payloads).where(F.col("kind") == "page")
    rows = explode_items(pages, F.col("doc.items"), ["payload_id"])
    return rows.select("payload_id", "position",
                       F.col("item.track").isNotNull().alias("has_track"),
                       F.col("item.track.id").alias("song_id"))


def with_chart_size(parsed: DataFrame, charts: DataFrame) -> DataFrame:
    """Attach each payload's chart size (the registry is small and counted before broadcast).

    Payloads of charts that the registry lacks have no size."""
    sizes = counted_broadcast(charts.select("chart_id", F.col("chart_size").alias("n")))
    return parsed.join(sizes, "chart_id", "left")


def kept_pages(payloads: DataFrame, charts: DataFrame, keep_body: bool = False) -> DataFrame:
    """Chart pages with ``kept`` = their first n items, n being the chart's size."""
    parsed = with_chart_size(parse_payloads(payloads, keep_body), charts)
    kept = F.when(F.col("kind") == "page", F.slice("doc.items", 1, F.col("n")))
    return parsed.withColumn("kept", kept).drop("doc")


def chart_first_n(payloads: DataFrame, charts: DataFrame) -> DataFrame:
    pages = kept_pages(payloads, charts).where(F.col("kind") == "page")
    rows = explode_items(pages, F.col("kept"), ["payload_id"])
    return rows.select("payload_id", "position",
                       F.col("item.track").isNotNull().alias("has_track"),
                       F.col("item.track.id").alias("song_id"))


def lead_artist(artists: Column) -> Column:
    """First element of the artist list; null for an empty or missing list."""
    return F.get(artists, 0)


def snapshot_fields(track: Column, normalize_release: bool) -> list[Column]:
    """The twelve snapshot fields of a track, in staging order."""
    first = lead_artist(track["artists"])
    raw_release = track["album"]["release_date"]
    return [
        track["id"].alias("song_id"),
        track["name"].alias("song_name"),
        first["name"].alias("artist_name"),
        first["id"].alias("artist_id"),
        track["duration_ms"].alias("song_duration_ms"),
        track["popularity"].alias("popularity"),
        track["explicit"].alias("explicit"),
        track["track_number"].alias("number_on_album"),
        track["album"]["id"].alias("album_id"),
        track["album"]["name"].alias("album_name"),
        (release_date(raw_release) if normalize_release else raw_release).alias("album_release_date"),
        track["album"]["total_tracks"].alias("album_total_tracks"),
    ]


def chart_flatten(payloads: DataFrame, charts: DataFrame) -> DataFrame:
    """The twelve raw snapshot fields of each kept item with a track, before any gate."""
    pages = kept_pages(payloads, charts).where(F.col("kind") == "page")
    rows = explode_items(pages, F.col("kept"), ["payload_id"]).where(F.col("item.track").isNotNull())
    return rows.select("payload_id", "position", *snapshot_fields(F.col("item.track"), False))


def lead_artist_pick(payloads: DataFrame, charts: DataFrame) -> DataFrame:
    pages = kept_pages(payloads, charts).where(F.col("kind") == "page")
    rows = explode_items(pages, F.col("kept"), ["payload_id"]).where(F.col("item.track").isNotNull())
    artists = F.col("item.track.artists")
    first = lead_artist(artists)
    return rows.select("payload_id", "position",
                       F.when(artists.isNotNull(), F.size(artists)).cast("int").alias("artist_count"),
                       first["id"].alias("artist_id"), first["name"].alias("artist_name"))


def release_date_normalize(payloads: DataFrame, charts: DataFrame) -> DataFrame:
    raw = chart_flatten(payloads, charts).select(F.col("album_release_date").alias("raw_release_date"))
    return raw.distinct().select("raw_release_date",
                                 release_date(F.col("raw_release_date")).alias("release_date"))


def release_date_repair_audit(payloads: DataFrame, charts: DataFrame) -> DataFrame:
    rows = chart_flatten(payloads, charts)
    return (rows.groupBy(release_outcome(F.col("album_release_date")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("items"), F.count_distinct("album_id").alias("albums")))


def _item_has_null_key(item: Column) -> Column:
    track = item["track"]
    artists = track["artists"]
    return (item.isNull() | track.isNull() | track["id"].isNull() | track["album"]["id"].isNull()
            | artists.isNull() | (F.size(artists) == 0) | lead_artist(artists)["id"].isNull())


def gate_columns(pages: DataFrame) -> DataFrame:
    """Add the gate verdict of every payload: kept_items, distinct ids, checks and reason.

    Expects ``kind``, ``n`` and ``kept`` (see :func:`kept_pages`). Null ids together count as one
    distinct value, as ``array_distinct`` keeps a single null.
    """
    kept = F.col("kept")
    kept_items = F.coalesce(F.size(kept), F.lit(0)).cast("int")
    distinct_ids = F.size(F.array_distinct(F.transform(kept, lambda x: x["track"]["id"]))).cast("int")
    null_key = F.exists(kept, _item_has_null_key)
    reason = (F.when(F.col("kind") != "page", F.lit("malformed"))
              .when(F.col("n").isNull(), F.lit("unknown_chart"))
              .when(null_key, F.lit("null_key"))
              .when(kept_items != F.col("n"), F.lit("wrong_size"))
              .when(distinct_ids < F.col("n"), F.lit("duplicate_id")))
    return pages.select("*", kept_items.alias("kept_items"),
                        F.when(F.col("kind") == "page", distinct_ids).alias("distinct_song_ids"),
                        reason.alias("reason"))


def gated_payloads(payloads: DataFrame, charts: DataFrame, keep_body: bool = False) -> DataFrame:
    """Every payload with its kept items and gate verdict; ``reason`` is null when accepted."""
    return gate_columns(kept_pages(payloads, charts, keep_body)).withColumn(
        "accepted", F.col("reason").isNull())


def chart_shape_gate(payloads: DataFrame, charts: DataFrame) -> DataFrame:
    gated = gated_payloads(payloads, charts).where(F.col("kind") == "page")
    return gated.select("payload_id", F.col("n").alias("expected_size"), "kept_items",
                        F.coalesce(F.col("kept_items") == F.col("n"), F.lit(False)).alias("passes"))


def duplicate_song_gate(payloads: DataFrame, charts: DataFrame) -> DataFrame:
    gated = gated_payloads(payloads, charts).where(F.col("kind") == "page")
    return gated.select("payload_id", "kept_items", "distinct_song_ids",
                        F.coalesce(F.col("distinct_song_ids") == F.col("n"), F.lit(False)).alias("passes"))


def payload_rejects(payloads: DataFrame, charts: DataFrame, keep_body: bool = False) -> DataFrame:
    """One row per payload failing a gate, with the first failed check as reason."""
    gated = gated_payloads(payloads, charts, keep_body).where(~F.col("accepted"))
    cols = ["payload_id", "chart_id", "run_date", "landed_at", "reason"]
    return gated.select(*cols, *(["source_file", "body"] if keep_body else []))
