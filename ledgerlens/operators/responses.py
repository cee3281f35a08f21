"""JSON-RPC requests and responses as tables.

Requests are rows ``(request_key?, method, params, body)``; responses are rows
``(request_key, method, params, http_status, body, attempts, requested_at)``.
Bodies are parsed once into a VARIANT, so results keep their numbers exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.documents import field, is_json_object, parse_json_text, with_parsed

LIST_METHOD = "getSignaturesForAddress"
TX_METHOD = "getTransaction"
# Outcomes of a recorded response, in the order their checks apply.
OUTCOMES = ("transport_error", "http_error", "invalid_json", "api_error", "missing_result", "null_result", "ok")
# Statuses worth another attempt besides a missing response.
RETRYABLE_STATUS = "http_status = 429 OR http_status BETWEEN 500 AND 599"


def _json_string(text: Column) -> Column:
    """JSON string literal (quoted and escaped) of a text column."""
    return F.regexp_replace(F.to_json(F.array(text)), r"^\[|\]$", "")


def trim_blank(text: Column) -> Column:
    """Text without surrounding white space (spaces, tabs, line breaks); case is kept."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def listing_requests(addresses: DataFrame) -> DataFrame:
    """One ``getSignaturesForAddress`` request per distinct trimmed address."""
    distinct = addresses.select(trim_blank(F.col("address")).alias("address")).distinct()
    body = F.to_json(
        F.struct(
            F.lit("2.0").alias("jsonrpc"),
            F.lit(1).alias("id"),
            F.lit(LIST_METHOD).alias("method"),
            F.array("address").alias("params"),
        )
    )
    return distinct.select("address", F.lit(LIST_METHOD).alias("method"), body.alias("body"))


def page_body(address: Column, before: Column, entries: int) -> Column:
    """Body of the call for the next ``entries`` signatures of an address, after ``before`` or from the newest on."""
    options = F.to_json(F.struct(F.lit(entries).alias("limit"), before.alias("before")))
    params = F.concat(F.lit("["), _json_string(address), F.lit(","), options, F.lit("]"))
    return F.concat(F.lit(f'{{"jsonrpc":"2.0","id":1,"method":"{LIST_METHOD}","params":'), params, F.lit("}"))


def transaction_requests(signatures: DataFrame) -> DataFrame:
    """One ``getTransaction`` request per distinct non-null signature (byte-exact)."""
    distinct = signatures.select("signature").where(F.col("signature").isNotNull()).distinct()
    body = F.concat(
        F.lit('{"jsonrpc":"2.0","id":1,"method":"getTransaction","params":['),
        _json_string(F.col("signature")),
        F.lit(',{"maxSupportedTransactionVersion":0}]}'),
    )
    return distinct.select("signature", F.lit(TX_METHOD).alias("method"), body.alias("body"))


def with_outcome(responses: DataFrame) -> DataFrame:
    """Responses with ``outcome`` and the parsed ``_result`` VARIANT.

    The first rule that applies wins: no status is ``transport_error``; a
    status of 400 or more ``http_error``; a body that is null, empty or not
    JSON ``invalid_json``; an object with the key ``error`` (whatever its
    value) ``api_error``; a non-object or an object without ``result``
    ``missing_result``; a JSON null result ``null_result``; else ``ok``.
    """
    parsed = with_parsed(responses, "body", "_body")
    body, status = F.col("_body"), F.col("http_status")
    is_object = is_json_object(F.col("body"), body)
    error = F.try_variant_get(body, "$.error", "variant")
    result = F.try_variant_get(body, "$.result", "variant")
    outcome = (
        F.when(status.isNull(), "transport_error")
        .when(status >= 400, "http_error")
        .when(body.isNull(), "invalid_json")
        .when(is_object & error.isNotNull(), "api_error")
        .when(~is_object | result.isNull(), "missing_result")
        .when(F.is_variant_null(result), "null_result")
        .otherwise("ok")
    )
    return parsed.withColumn("outcome", outcome).withColumn(
        "_result", F.when(F.col("outcome") == "ok", result)
    ).drop("_body")


def decode_responses(responses: DataFrame) -> DataFrame:
    """Every response classified, with the JSON text of its result when ``ok``."""
    return with_outcome(responses).select(
        "request_key", "method", "outcome", F.to_json("_result").alias("result")
    )


def first_param(params: Column) -> Column:
    """First element of a JSON array of call parameters, as text."""
    return field(parse_json_text(params), "$[0]", "string")


def listed_signatures(responses: DataFrame) -> DataFrame:
    """One row per entry of every successful listing whose result is an array.

    ``pos`` is the 0-based position; response order and duplicates are kept.
    """
    listings = with_outcome(responses.where(F.col("method") == LIST_METHOD)).where(F.col("outcome") == "ok")
    entries = listings.select(
        "request_key",
        "address",
        F.posexplode(F.try_variant_get("_result", "$", "array<variant>")).alias("pos", "_entry"),
    )
    return entries.select(
        "request_key",
        "address",
        F.col("pos").cast("int").alias("pos"),
        F.try_variant_get("_entry", "$.signature", "string").alias("signature"),
    )


def cap_signatures(listed: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` entries of each listing; duplicates inside the first ``k`` count toward ``k``."""
    return listed.where(F.col("pos") < k)


def fetched_documents(responses: DataFrame) -> DataFrame:
    """Successful transaction lookups: signature, the document's block time and its JSON text."""
    lookups = with_outcome(responses.where(F.col("method") == TX_METHOD)).where(F.col("outcome") == "ok")
    return lookups.select(
        "request_key",
        first_param(F.col("params")).alias("signature"),
        F.try_variant_get("_result", "$.blockTime", "bigint").alias("block_time"),
        F.to_json("_result").alias("result"),
    )


def ingest_counts(responses: DataFrame, k: int = 10) -> DataFrame:
    """Per successful listing: entries listed, kept by the cap and kept with a fetched document."""
    listings = with_outcome(responses.where(F.col("method") == LIST_METHOD)).where(F.col("outcome") == "ok")
    listed = listings.select(
        "request_key",
        "address",
        F.coalesce(F.size(F.try_variant_get("_result", "$", "array<variant>")), F.lit(0)).alias("_n"),
    ).select(
        "request_key",
        "address",
        F.when(F.col("_n") < 0, 0).otherwise(F.col("_n")).cast("bigint").alias("listed"),
    )
    fetched_sigs = fetched_documents(responses).select("signature").distinct().withColumn("_fetched", F.lit(True))
    kept = cap_signatures(listed_signatures(responses), k).join(fetched_sigs, "signature", "left")
    per_listing = kept.groupBy("request_key").agg(
        F.count(F.lit(1)).alias("kept"), F.count("_fetched").alias("fetched")
    )
    return listed.join(per_listing, "request_key", "left").select(
        "request_key",
        "address",
        "listed",
        F.coalesce("kept", F.lit(0)).alias("kept"),
        F.coalesce("fetched", F.lit(0)).alias("fetched"),
    )


def response_outcome_summary(responses: DataFrame) -> DataFrame:
    """Requests, retried requests and attempts per method and outcome."""
    return with_outcome(responses).groupBy("method", "outcome").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.sum("attempts").cast("bigint").alias("attempts"),
    )


def fetch_retry_backlog(responses: DataFrame) -> DataFrame:
    """Signatures whose lookups failed with a retryable error and never succeeded."""
    lookups = with_outcome(responses.where(F.col("method") == TX_METHOD)).select(
        first_param(F.col("params")).alias("signature"),
        "outcome",
        "requested_at",
        (F.col("http_status").isNull() | F.expr(RETRYABLE_STATUS)).alias("retryable"),
    )
    per_sig = lookups.groupBy("signature").agg(
        F.count_if("retryable").alias("failed_requests"),
        F.max(F.when(F.col("retryable"), F.col("requested_at"))).alias("last_requested_at"),
        F.count_if(F.col("outcome") == "ok").alias("_ok"),
    )
    return per_sig.where((F.col("failed_requests") > 0) & (F.col("_ok") == 0)).drop("_ok")


def pending_signatures(listed: DataFrame, landed_ids: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Distinct listed signatures not yet landed or stored (byte-exact)."""
    fetched = landed_ids.select(F.col("id").alias("signature")).unionByName(
        stored_ids.select(F.col("id").alias("signature"))
    ).where(F.col("signature").isNotNull())
    wanted = listed.select("signature").where(F.col("signature").isNotNull()).distinct()
    return wanted.join(fetched, "signature", "left_anti")


# How far a listed signature came, from the least to the most.
LINEAGE = ("pending", "failed", "fetched", "dropped", "rejected", "staged")


def transaction_lineage(responses: DataFrame, documents: DataFrame, stored: DataFrame) -> DataFrame:
    """``(signature, addresses, status)`` per listed signature: the furthest step it reached.

    ``documents`` has the landed JSON objects as ``(id, retained, has_program)``
    and ``stored`` the raw log as ``(id, has_program)``.  Every table states the
    step it proves for a signature, and one grouped maximum over all of them
    gives the status.  ``addresses`` counts the addresses that list it.
    """

    def reached(signature: Column, step: Column) -> list[Column]:
        place = F.array_position(F.array(*[F.lit(s) for s in LINEAGE]), step)
        return [signature.alias("signature"), F.lit(None).cast("string").alias("address"), place.alias("step")]

    in_raw = F.when(F.col("has_program"), "staged").otherwise("rejected")
    lookups = with_outcome(responses.where(F.col("method") == TX_METHOD))
    facts = [
        lookups.select(*reached(first_param(F.col("params")), F.when(F.col("outcome") == "ok", "fetched").otherwise("failed"))),
        documents.select(*reached(F.col("id"), F.when(F.col("retained"), in_raw).otherwise("dropped"))),
        stored.select(*reached(F.col("id"), in_raw)),
    ]
    listed = listed_signatures(responses).select("signature", "address").distinct()
    every = listed.select("signature", "address", F.lit(1).cast("long").alias("step"), F.lit(True).alias("listed"))
    for fact in facts:
        every = every.unionByName(fact, allowMissingColumns=True)
    known = every.where(F.col("signature").isNotNull()).groupBy("signature").agg(
        F.count("address").alias("addresses"), F.max("step").cast("int").alias("step"), F.max("listed").alias("listed")
    )
    status = F.element_at(F.array(*[F.lit(s) for s in LINEAGE]), F.col("step"))
    return known.where("listed").select("signature", "addresses", status.alias("status"))
