import os
import re

import pandas as pd
import pytest

from eventide.plans import cells as P
from tests.oracle import assert_same

CASES = [
    (P.cells_upsert, P.CELLS_UPSERT_SQL),
    (P.cells_append, P.CELLS_APPEND_SQL),
    (P.cells_increment, P.CELLS_INCREMENT_SQL),
    (P.cells_delete, P.CELLS_DELETE_SQL),
    (P.cells_get, P.CELLS_GET_SQL),
    (P.cells_scan, P.CELLS_SCAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), folder, sql)


WHOLE = re.compile(r"^[+-]?[0-9]+$")


def replay_model(folder):
    """Apply the change log one mutation at a time to a dict of cells."""
    cells = pd.read_parquet(os.path.join(folder, "cells.parquet"))
    muts = pd.read_parquet(os.path.join(folder, "cell_mutations.parquet")).sort_values("seq")
    state = {}
    for r in cells.sort_values("version").itertuples():
        state[(r.row_key, r.family, r.qualifier)] = r.value
    for m in muts.itertuples():
        rk = None if pd.isna(m.row_key) else m.row_key
        q = None if pd.isna(m.qualifier) else m.qualifier
        v = None if pd.isna(m.value) else m.value
        key = (rk, m.family, q)
        if m.op == "put" and rk is not None and q is not None and v is not None:
            state[key] = v
        elif m.op == "append" and rk is not None and q is not None and v is not None:
            state[key] = state.get(key, "") + v
        elif m.op == "increment" and rk is not None and q is not None and v is not None:
            cur = state.get(key)
            if WHOLE.match(v.strip()) and (cur is None or WHOLE.match(cur.strip())):
                state[key] = str((0 if cur is None else int(cur.strip())) + int(v.strip()))
        elif m.op == "delete_row" and rk is not None:
            state = {k: x for k, x in state.items() if k[0] != rk}
        elif m.op == "delete_family" and rk is not None:
            state = {k: x for k, x in state.items() if not (k[0] == rk and k[1] == m.family)}
        elif m.op == "drop_family":
            state = {k: x for k, x in state.items() if k[1] != m.family}
    return sorted((*k, v) for k, v in state.items())


def test_apply_changes_matches_replay(spark, sf001, odd):
    for folder in (sf001, odd):
        got = sorted(tuple(r) for r in P.cells_apply_changes(spark, folder).collect())
        assert got == replay_model(folder)
