"""Landed API responses: validation, the latest valid body per resource, and its scans.

A response lands once per fetch, so the same resource (series, endpoint,
season, round) can arrive many times: retries after failed calls, reruns
after a stop, and later revisions of a round.  Responses are validated
first; the usable ones are reduced to the latest per resource; the scans
then unnest only those bodies.

Bodies are parsed with Spark's ``VARIANT`` type, and every field is read with
``try_variant_get`` so one malformed element cannot drop its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.functions import dates
from pitwall.operators.latest import latest_by_key

#: The endpoints the jobs read.
ENDPOINTS = ("races", "results", "constructors")

#: Quarantine reasons, in the order they are tested.
FAILED_CALL = "failed_call"
BAD_JSON = "bad_json"
BAD_SHAPE = "bad_shape"
BAD_ENDPOINT = "bad_endpoint"

RESOURCE_KEYS = ["series", "endpoint", "season", "round"]


def normalized_endpoint(endpoint: Column | str = "endpoint") -> Column:
    """Endpoint compared trimmed and lower-cased (``' Results'`` is ``results``)."""
    c = F.col(endpoint) if isinstance(endpoint, str) else endpoint
    return F.lower(F.trim(c))


@contextmanager
def repeated_members(spark: SparkSession) -> Iterator[None]:
    """Plans made inside read JSON objects that name a member twice; the last value counts, as in other parsers.

    Spark takes the setting over when a plan is made, so the session's own value is
    put back at once.
    """
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def is_well_formed_json(body: Column) -> Column:
    """True when ``body`` is exactly one JSON value.

    Spark's JSON parser stops after the first value and ignores what follows.
    So the body is parsed as the element of an array and again as a member
    with another one after it: a truncated body, trailing text or brackets and
    several values each break one of the two.
    """
    element = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$[0]", "variant")
    after = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"b":'), body, F.lit(',"e":0}'))), "$.e", "int")
    return element.isNotNull() & F.coalesce(after == 0, F.lit(False))


def _promised_list(body: Column, endpoint: Column) -> Column:
    """The list the endpoint promises, as ``array<variant>``; NULL when missing or not a list."""
    parsed = F.try_parse_json(body)
    race_list = F.try_variant_get(parsed, schemas.LIST_PATH["races"], "array<variant>")
    team_list = F.try_variant_get(parsed, schemas.LIST_PATH["constructors"], "array<variant>")
    return F.when(endpoint == "constructors", team_list).otherwise(race_list)


def with_validation(race_payloads: DataFrame) -> DataFrame:
    """The responses with ``endpoint`` normalized, ``given_endpoint`` as landed and a ``reason`` (NULL when usable).

    Reasons are tested in order: ``failed_call`` (status is not 200 or body is
    NULL), ``bad_json`` (not well-formed JSON), ``bad_shape`` (the promised
    list is missing or not a list), ``bad_endpoint`` (none of the three
    endpoints).  An empty list is valid.
    """
    ep = normalized_endpoint("endpoint")
    body = F.col("body")
    known = ep.isin(*ENDPOINTS)
    reason = (
        F.when((F.col("status") != 200) | F.col("status").isNull() | body.isNull(), F.lit(FAILED_CALL))
        .when(~is_well_formed_json(body), F.lit(BAD_JSON))
        .when(known & _promised_list(body, ep).isNull(), F.lit(BAD_SHAPE))
        .when(~known, F.lit(BAD_ENDPOINT))
    )
    with repeated_members(race_payloads.sparkSession):
        return race_payloads.withColumns({"endpoint": ep, "given_endpoint": F.col("endpoint"), "reason": reason})


def payload_quarantine(race_payloads: DataFrame) -> DataFrame:
    """Responses that cannot be used, one row each, with the reason they were set aside."""
    return rejected(with_validation(race_payloads))


def rejected(validated: DataFrame) -> DataFrame:
    """:func:`payload_quarantine` of responses that :func:`with_validation` has judged."""
    return (
        validated.where(F.col("reason").isNotNull())
        .select("response_id", "series", F.col("given_endpoint").alias("endpoint"), "season", "round", "fetched_at", "status", "reason")
    )


def latest_payloads(race_payloads: DataFrame) -> DataFrame:
    """The latest valid response per resource (series, endpoint, season, round).

    Latest means greatest ``fetched_at``, ties to the greater ``response_id``;
    NULL rounds (calendars, team lists) group together.  A resource without a
    valid response gives no row.  The body is returned exactly as stored.
    """
    return latest_valid(with_validation(race_payloads))


def latest_valid(validated: DataFrame) -> DataFrame:
    """:func:`latest_payloads` of responses that :func:`with_validation` has judged."""
    picked = latest_by_key(
        validated.where(F.col("reason").isNull()),
        keys=RESOURCE_KEYS,
        order=["fetched_at", "response_id"],
        payload=["body"],
    )
    return picked.select("response_id", "series", "endpoint", "season", "round", "fetched_at", "body")


def _elements(latest: DataFrame, endpoint: str) -> DataFrame:
    """One row per element of the promised list of the chosen bodies of ``endpoint``."""
    rows = latest.where(F.col("endpoint") == endpoint)
    if endpoint == "results":
        rows = rows.where(F.col("round").isNotNull())
    with repeated_members(latest.sparkSession):
        return rows.select(
            "series",
            F.col("season").alias("resp_season"),
            F.explode(_promised_list(F.col("body"), F.lit(endpoint))).alias("el"),
        )


def _field(el: Column, path: str) -> Column:
    return F.try_variant_get(el, path, "string")


def scan_calendar(latest: DataFrame) -> DataFrame:
    """Each season's race calendar from the chosen calendar bodies.

    ``season`` and ``round`` are the element's strings as integers and
    ``race_date`` its ``yyyy-MM-dd`` date; elements where any of the three does
    not parse are left out.  Races not yet run are included.
    """
    el = F.col("el")
    races = _elements(latest, "races").select(
        "series",
        dates.parse_int(_field(el, "$.season")).alias("season"),
        dates.parse_int(_field(el, "$.round")).alias("round"),
        _field(el, "$.raceName").alias("race_name"),
        dates.parse_iso_date(_field(el, "$.date")).alias("race_date"),
    )
    return races.where(
        F.col("season").isNotNull() & F.col("round").isNotNull() & F.col("race_date").isNotNull()
    )


def scan_results(latest: DataFrame) -> DataFrame:
    """Races with their nested results from the chosen results bodies, one row per race.

    ``results`` keeps the element's list in order, each entry as
    ``(position, driver_id, constructor_id)``; nothing is cast or filtered.
    """
    el = F.col("el")
    entries = F.try_variant_get(el, "$.Results", "array<variant>")
    results = F.transform(
        entries,
        lambda r: F.struct(
            _field(r, "$.position").alias("position"),
            _field(r, "$.Driver.driverId").alias("driver_id"),
            _field(r, "$.Constructor.constructorId").alias("constructor_id"),
        ),
    )
    return _elements(latest, "results").select(
        "series",
        _field(el, "$.season").alias("season"),
        _field(el, "$.round").alias("round"),
        _field(el, "$.raceName").alias("race_name"),
        _field(el, "$.date").alias("date"),
        results.alias("results"),
    )


def scan_points(latest: DataFrame) -> DataFrame:
    """The championship points of each result entry of the chosen results bodies, one row per entry.

    ``season`` and ``round`` are integers; races where either does not parse are
    left out, as are entries without a team id.  Points that are missing or no
    finite number count zero.
    """
    el, entry = F.col("el"), F.col("entry")
    number = _field(entry, "$.points").try_cast("double")
    points = F.when(F.abs(number) < float("inf"), number)
    races = _elements(latest, "results").select(
        "series",
        dates.parse_int(_field(el, "$.season")).alias("season"),
        dates.parse_int(_field(el, "$.round")).alias("round"),
        F.explode(F.try_variant_get(el, "$.Results", "array<variant>")).alias("entry"),
    )
    entries = races.select("series", "season", "round", _field(entry, "$.Constructor.constructorId").alias("constructor"), F.coalesce(points, F.lit(0.0)).alias("points"))
    return entries.where(F.col("season").isNotNull() & F.col("round").isNotNull() & F.col("constructor").isNotNull())


def scan_constructors(latest: DataFrame) -> DataFrame:
    """The teams of each season from the chosen team-list bodies; repeats kept."""
    el = F.col("el")
    return _elements(latest, "constructors").select(
        "series",
        F.col("resp_season").alias("season"),
        _field(el, "$.constructorId").alias("constructor_id"),
        _field(el, "$.name").alias("name"),
    )
