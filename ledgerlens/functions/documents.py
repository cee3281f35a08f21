"""Column expressions over transaction documents held as JSON text.

A document is parsed once into a VARIANT and every field is read from it by
path.  VARIANT keeps numbers exactly (20-digit integers, long decimals), so the
``meta`` and ``transaction`` payloads can be written back as JSON text with the
same JSON value as the source, which ``get_json_object`` and ``from_json`` do
not guarantee.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON paths of the document fields the ledger reads.
BLOCK_TIME = "$.blockTime"
SLOT = "$.slot"
META = "$.meta"
FEE = "$.meta.fee"
TRANSACTION = "$.transaction"
SIGNATURES = "$.transaction.signatures"
FIRST_SIGNATURE = "$.transaction.signatures[0]"
NUM_REQUIRED = "$.transaction.message.header.numRequiredSignatures"
ACCOUNT_KEYS = "$.transaction.message.accountKeys"
INSTRUCTIONS = "$.transaction.message.instructions"
FIRST_PROGRAM_INDEX = "$.transaction.message.instructions[0].programIdIndex"

# Follows a text that is parsed as part of an array; no document holds it.
END_OF_TEXT = "end of the text that ledgerlens parses"


def parse_json_text(text: Column) -> Column:
    """VARIANT of a JSON text, or null when the text is not valid JSON."""
    return F.try_parse_json(text)


def with_parsed(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the VARIANT of the JSON text column ``text``, parsed once per row; null unless all of it is one value.

    The parser stops after the first complete value, so the text is read as the
    first element of an array that ends in a marker: whatever follows its value
    breaks the array or comes before the marker, also where the text closes the
    array itself.

    The parse is produced by a one-element generator.  The optimizer pushes
    filters through plain projections by copying their expressions, which
    would parse a document once per predicate; it never pushes a filter on a
    generator's output below the generator, so the parse stays single.
    """
    pair = parse_json_text(F.concat(F.lit("["), F.col(text), F.lit(f',"{END_OF_TEXT}"]')))
    whole = F.when(F.try_variant_get("_pair", "$[1]", "string") == END_OF_TEXT, F.try_variant_get("_pair", "$[0]", "variant"))
    paired = df.select("*", F.explode(F.array(pair)).alias("_pair"))
    return paired.select("*", F.explode(F.array(whole)).alias(name)).drop("_pair")


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when the text parsed and its top-level value is an object.

    The text must also end with the object's closing brace.  Never null: a null
    text is not an object.
    """
    return F.coalesce(parsed.isNotNull() & text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$"), F.lit(False))


def field(parsed: Column, path: str, type_: str) -> Column:
    """Typed value at ``path``; null when absent, JSON null or not castable."""
    return F.try_variant_get(parsed, path, type_)


def json_text_at(parsed: Column, path: str) -> Column:
    """JSON text of the value at ``path``; SQL null when absent or JSON null."""
    sub = F.try_variant_get(parsed, path, "variant")
    return F.when(sub.isNotNull() & ~F.is_variant_null(sub), F.to_json(sub))


def signers(account_keys: Column, num_required: Column) -> Column:
    """The first ``num_required`` account keys, in order.

    All keys when the number exceeds the list, an empty list for 0, and null
    when the number or the key list is missing (or the number is negative).
    """
    return F.when(num_required >= 0, F.slice(account_keys, 1, num_required))


def key_at(account_keys: Column, index: Column) -> Column:
    """Account key at a 0-based index; null if the index is null, negative or past the end."""
    return F.get(account_keys, index)


def utc_date(epoch_seconds: Column) -> Column:
    """UTC calendar date of an epoch-second value, independent of the session time zone."""
    days = F.floor(epoch_seconds / F.lit(86400))
    return F.date_from_unix_date(days.try_cast("int"))


def utc_hour_start(epoch_seconds: Column) -> Column:
    """Start of the UTC hour holding an epoch-second value, as a timestamp."""
    return F.timestamp_seconds(F.floor(epoch_seconds / F.lit(3600)) * F.lit(3600))


def program_indexes(parsed: Column) -> Column:
    """``programIdIndex`` of every instruction, in order (null when there is no list)."""
    instructions = F.try_variant_get(parsed, INSTRUCTIONS, "array<variant>")
    return F.transform(
        instructions, lambda ins: F.try_variant_get(ins, "$.programIdIndex", "int")
    )


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def program_sequence(transaction: Column) -> Column:
    """The programs that the instructions of a transaction (JSON text) call, in order; unknown ones are left out."""

    def programs(tx: Column) -> Column:
        instructions = field(tx, "$.message.instructions", "array<variant>")
        return _with(
            field(tx, "$.message.accountKeys", "array<string>"),
            lambda keys: F.transform(instructions, lambda i: key_at(keys, F.try_variant_get(i, "$.programIdIndex", "int"))),
        )

    return F.array_compact(_with(parse_json_text(transaction), programs))


def called_programs(transaction: Column) -> Column:
    """The distinct programs that any instruction of a transaction (JSON text) calls."""
    return F.array_distinct(program_sequence(transaction))


def _all_accounts(tx: Column, meta: Column) -> Column:
    """A transaction's account keys followed by the writable and the read-only addresses it loaded."""
    loaded = [field(meta, f"$.loadedAddresses.{kind}", "array<string>") for kind in ("writable", "readonly")]
    return F.concat(*[F.coalesce(part, F.array()) for part in (field(tx, "$.message.accountKeys", "array<string>"), *loaded)])


def _account_amounts(transaction: Column, meta: Column, lists: dict[str, str]) -> Column:
    """``(account, *lists)`` of every position that has an account and all the amounts, in order.

    ``lists`` maps the name of an amount to the path of its list in ``meta``.
    """

    def paired(p: Column) -> Column:
        def entry(account: Column, place: Column) -> Column:
            amounts = [F.try_variant_get(F.get(p[name], place), "$", "bigint").alias(name) for name in lists]
            return F.struct(account.alias("account"), *amounts)

        return F.transform(p["keys"], entry)

    every = _with(
        F.struct(parse_json_text(transaction).alias("tx"), parse_json_text(meta).alias("meta")),
        lambda d: _with(
            F.struct(
                _all_accounts(d["tx"], d["meta"]).alias("keys"),
                *[field(d["meta"], path, "array<variant>").alias(name) for name, path in lists.items()],
            ),
            paired,
        ),
    )
    return F.filter(every, lambda b: reduce(and_, [b[name].isNotNull() for name in ("account", *lists)]))


def balances_after(transaction: Column, meta: Column) -> Column:
    """``(account, balance)`` of every position with a balance after the transaction (both JSON texts), in order."""
    return _account_amounts(transaction, meta, {"balance": "$.postBalances"})


def balance_changes(transaction: Column, meta: Column) -> Column:
    """``(account, opening, closing)``: each account's balances before and after the transaction, at its first position with both."""
    both = _account_amounts(transaction, meta, {"opening": "$.preBalances", "closing": "$.postBalances"})

    def first_places(entries: Column) -> Column:
        return F.filter(entries, lambda e, place: F.array_position(entries["account"], e["account"]) == place + 1)

    return _with(both, first_places)


def instruction_calls(transaction: Column, meta: Column) -> Column:
    """``(program, accounts, data)`` of every instruction, in order; indexes become the accounts they point to."""

    def call(instruction: Column, keys: Column, accounts: Column) -> Column:
        indexes = field(instruction, "$.accounts", "array<variant>")
        return F.struct(
            key_at(keys, field(instruction, "$.programIdIndex", "int")).alias("program"),
            F.transform(indexes, lambda i: key_at(accounts, F.try_variant_get(i, "$", "int"))).alias("accounts"),
            field(instruction, "$.data", "string").alias("data"),
        )

    def calls(tx: Column, meta: Column) -> Column:
        lists = F.struct(
            field(tx, "$.message.accountKeys", "array<string>").alias("keys"), _all_accounts(tx, meta).alias("accounts")
        )
        instructions = field(tx, "$.message.instructions", "array<variant>")
        return _with(lists, lambda at: F.transform(instructions, lambda i: call(i, at["keys"], at["accounts"])))

    parsed = F.struct(parse_json_text(transaction).alias("tx"), parse_json_text(meta).alias("meta"))
    return _with(parsed, lambda d: calls(d["tx"], d["meta"]))


def failure_cause(transaction: Column, meta: Column) -> Column:
    """``(instruction, program, error, code)`` of a failed transaction (both JSON texts).

    An error of one instruction names its 0-based place and a cause; any other
    error is its own cause and has neither place nor program.  A cause is a text,
    or an object whose only key names the error and may hold its code.
    """

    def described(tx: Column, place: Column, cause: Column) -> Column:
        called = F.get(field(tx, "$.message.instructions", "array<variant>"), place)
        parts = field(cause, "$", "map<string,variant>")
        only = F.when(F.size(parts) == 1, F.map_entries(parts)[0])
        text = F.when(F.schema_of_variant(cause) == "STRING", field(cause, "$", "string"))
        whole = F.schema_of_variant(only["value"]) == "BIGINT"
        return F.struct(
            place.alias("instruction"),
            key_at(field(tx, "$.message.accountKeys", "array<string>"), field(called, "$.programIdIndex", "int")).alias("program"),
            F.coalesce(text, only["key"]).alias("error"),
            F.when(whole, field(only["value"], "$", "bigint")).alias("code"),
        )

    def explained(tx: Column, err: Column) -> Column:
        stopped = field(err, "$.InstructionError", "variant")
        cause = F.when(stopped.isNull(), err).otherwise(field(stopped, "$[1]", "variant"))
        parts = F.struct(field(stopped, "$[0]", "int").alias("place"), cause.alias("cause"))
        return _with(parts, lambda p: described(tx, p["place"], p["cause"]))

    parsed = F.struct(parse_json_text(transaction).alias("tx"), field(parse_json_text(meta), "$.err", "variant").alias("err"))
    return _with(parsed, lambda d: explained(d["tx"], d["err"]))
