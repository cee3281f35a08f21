"""A small hand-computed ledger of edge cases, built as landed documents.

Every row is made up for the tests.  The reporting day is 2024-01-25, so the
retention cutoff is 2022-01-25 and the trailing week starts 2024-01-18.
"""

import datetime as dt
import json

AS_OF = dt.date(2024, 1, 25)
LANDED_AT = dt.datetime(2024, 1, 25, 12, 0, 0)

# batch_id, seq, signatures, blockTime, numRequiredSignatures, accountKeys, instruction indexes
EDGE_ROWS = [
    (1, 1, ["t1"], 1705536000, 1, ["A", "P1"], [1]),  # first second of the week: in
    (1, 2, ["t2", "t2b"], 1706140799, 2, ["A", "B", "P1", "P2"], [3, 2]),  # last second; first instruction only
    (1, 3, ["t3", "t3b"], 1705708800, 2, ["B", "A", "P1"], [2]),  # same signers reordered count once
    (1, 4, ["t4"], 1705535999, 1, ["C", "P1"], [1]),  # one second before the week: out
    (1, 5, ["t5"], 1706140800, 1, ["D", "P2"], [1]),  # on as_of: out
    (1, 6, ["t6"], 1706227200, 1, ["E", "P2"], [1]),  # after as_of: counts, the window has no upper bound
    (1, 7, ["t7"], 1643068800, 1, ["F", "P1"], [1]),  # on the retention cutoff: kept
    (1, 8, ["t8"], 1643068799, 1, ["G", "P1"], [1]),  # one second earlier: dropped
    (1, 9, ["t9"], None, 1, ["G", "P1"], [1]),  # null time: dropped
    (1, 10, [], 1705708800, 1, ["I", "P1"], [1]),  # rejected, null_id
    (1, 11, ["t11"], 1705708800, 1, ["J", "P1"], []),  # no instruction: rejected, null_program
    (1, 12, ["t12"], 1705708800, 1, ["K", "P1"], [9]),  # index out of range: rejected, null_program
    (1, 13, ["t13"], 1705708800, 0, ["P3"], [0]),  # no signers: counts for P3, adds no user
    (1, 14, ["t1"], 1705708800, 1, ["X", "P3"], [1]),  # conflicting duplicate in the batch: loses
    (2, 1, ["t2"], 1705708800, 1, ["Y", "P3"], [1]),  # conflicting duplicate in a later batch: loses
    (2, 2, ["t16"], 1705708800, 1, ["H", "P3"], [1]),  # new row: changes both aggregates
]


def document(signatures, block_time, n, keys, idx, seq, fee=5000):
    return json.dumps(
        {
            "blockTime": block_time,
            "slot": seq,
            "meta": {"err": None, "fee": fee},
            "transaction": {
                "signatures": signatures,
                "message": {
                    "header": {"numRequiredSignatures": n},
                    "accountKeys": keys,
                    "instructions": [{"programIdIndex": i} for i in idx],
                },
            },
        }
    )


def landed_rows(batch_id=None, renumber_to=None):
    """Landed-table rows ``(run_date, batch_id, seq, address, landed_at, doc)`` of the edge ledger."""
    out = []
    for b, seq, sigs, bt, n, keys, idx in EDGE_ROWS:
        if batch_id is not None and b != batch_id:
            continue
        out.append(("20240125", renumber_to or b, seq, "addr", LANDED_AT, document(sigs, bt, n, keys, idx, seq)))
    return out


LANDED_DDL = "run_date string, batch_id bigint, seq bigint, address string, landed_at timestamp, doc string"
