"""Landing file formats: one JSON array per file, and JSON Lines with a broken line."""

import json

from ledgerlens.operators.metrics import weekly_active_signers
from ledger_rows import AS_OF, LANDED_AT, LANDED_DDL, landed_rows


def write_text(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_window_upper_bound_switch(spark):
    from ledgerlens.operators.normalize import normalize_documents
    from ledgerlens.operators.stage import accepted_rows, first_wins

    raw = normalize_documents(spark.createDataFrame(landed_rows(1), LANDED_DDL), AS_OF, ingested_at=LANDED_AT)
    stage = first_wins(accepted_rows(raw), ["blockDate", "signers"])
    assert weekly_active_signers(stage, AS_OF).first().distinct_payers == 3
    assert weekly_active_signers(stage, AS_OF, include_future=False).first().distinct_payers == 2
