"""The fetch phase over a ledger folder: requests, recorded responses and landing.

Each function takes ``(spark, folder)``.  With no network, the fetch is
answered from the folder's recorded ``rpc_responses`` (``replay_responses``);
``ledgerlens.sources.rpc.fetch_json`` is the live sender with the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import DEFAULT_AS_OF, as_date
from ledgerlens.operators import responses as R
from ledgerlens.operators.normalize import document_fields, parse_documents
from ledgerlens.sources import landing
from ledgerlens.plans.pipeline import SOLANA, extract
from ledgerlens.sources.rpc import keyed_requests, replay_responses
from ledgerlens.sources.tables import read_table, table_path
from ledgerlens.sources.workspace import new_folder

# Batch id given to a landing made by the standalone landing report.
LANDING_BATCH_ID = 7


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rpc_responses")


def build_listing_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One signature-listing request per distinct tracked address (trimmed)."""
    return R.listing_requests(read_table(spark, folder, "addresses"))


def build_transaction_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One transaction lookup request per distinct listed signature."""
    return R.transaction_requests(R.listed_signatures(_responses(spark, folder)))


def decode_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded response with its outcome and result."""
    return R.decode_responses(_responses(spark, folder))


def extract_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry of every successful listing, in response order."""
    return R.listed_signatures(_responses(spark, folder))


def cap_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten entries of every successful listing."""
    return R.cap_signatures(R.listed_signatures(_responses(spark, folder)), 10)


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction lookups that returned a document."""
    return R.fetched_documents(_responses(spark, folder))


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per successful listing: listed, kept by the cap of ten, and kept with a fetched document."""
    return R.ingest_counts(_responses(spark, folder), 10)


def response_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.response_outcome_summary(_responses(spark, folder))


def fetch_retry_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return R.fetch_retry_backlog(_responses(spark, folder))


def landed_ids(landed: DataFrame) -> DataFrame:
    """First signature of every landed document that is a JSON object (any age)."""
    fields = document_fields(parse_documents(landed.select("doc")), [])
    return fields.where(F.col("is_object")).select("id")


def skip_fetched(spark: SparkSession, folder: str) -> DataFrame:
    """Listed signatures not yet landed or stored in an earlier run."""
    listed = R.listed_signatures(_responses(spark, folder))
    landed = landed_ids(read_table(spark, folder, "landed_transactions"))
    stored = read_table(spark, folder, "raw_transaction").select("id")
    return R.pending_signatures(listed, landed, stored)


def land_fetched(spark: SparkSession, docs: DataFrame, root: str, as_of=DEFAULT_AS_OF, batch_id: int = LANDING_BATCH_ID) -> DataFrame:
    """Land documents as batch ``batch_id`` of day ``as_of`` and return that batch read back."""
    run_date = as_date(as_of).strftime("%Y%m%d")
    landing.land_json(spark, docs, root, run_date, batch_id)
    back = landing.read_landing(spark, root)
    return back.where((F.col("run_date") == run_date) & (F.col("batch_id") == batch_id))


def land_json(spark: SparkSession, folder: str) -> DataFrame:
    """Land the fetched documents of the recorded lookups and read the batch back."""
    docs = R.fetched_documents(_responses(spark, folder)).select(F.col("result").alias("doc"))
    return land_fetched(spark, docs, new_folder(spark, "landing"))


def fetch_json(spark: SparkSession, folder: str) -> DataFrame:
    """Listing and lookup requests for the tracked addresses, sent to the record of responses."""
    recorded = _responses(spark, folder)
    listing = keyed_requests(R.listing_requests(read_table(spark, folder, "addresses")))
    lookups = keyed_requests(R.transaction_requests(R.listed_signatures(recorded)))
    return replay_responses(listing.unionByName(lookups), recorded)


def extract_job(spark: SparkSession, folder: str, cap: int | None = None, as_of=DEFAULT_AS_OF, batch_id: int = 1) -> DataFrame:
    """Fetch phase from the tracked addresses to landed documents.

    Addresses become listing requests; their responses are written once and
    read back, listed signatures are optionally capped per listing, and every
    distinct signature becomes one lookup.  Lookup responses are written once
    too, and the documents of the successful ones are landed as batch
    ``batch_id`` of day ``as_of``.  Returns the landed batch read back.
    """
    recorded = _responses(spark, folder)
    work = new_folder(spark, "extract")
    docs = extract(SOLANA, read_table(spark, folder, "addresses"), lambda req: replay_responses(req, recorded), work, cap)
    return land_fetched(spark, docs, f"{work}/landing", as_of, batch_id)


def scan_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows with their parsed fields, corrupt documents flagged (declared schema)."""
    return landing.scan_documents(landing.read_landed_table(spark, table_path(folder, "landed_transactions")))


def compact_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landed documents rewritten into fewer files per landing day, read back."""
    source = landing.read_landed_table(spark, table_path(folder, "landed_transactions"))
    target = new_folder(spark, "compacted")
    landing.compact_files(source, target)
    return spark.read.schema(landing.LANDED_SCHEMA).parquet(target).select(
        "run_date", "batch_id", "seq", "address", "landed_at", "doc"
    )
