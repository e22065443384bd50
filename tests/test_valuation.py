"""Revenue estimates: both pricing plans against a plain-Python sum."""

import pytest

from ticketlens.operators.valuation import average_fines, revenue_by

# Made-up tickets: a hot plate, a code without a fines row, a code whose fines are both NULL,
# a NULL code and a NULL plate.
ROWS = ([("HOT1", 21)] * 40 + [("HOT1", 38)] * 5 + [("A1", 21), ("A1", 99), ("A1", 7), ("A1", None)]
        + [("B2", 7), ("B2", 7), ("C3", 99), (None, 21), (None, 38)])
FINES = [(21, 65, 45), (38, 65, 35), (7, None, None), (14, 115, None)]


def _expected():
    fine = {c: (sum(v for v in (a, b) if v is not None) / sum(v is not None for v in (a, b))
                if (a, b) != (None, None) else None) for c, a, b in FINES}
    out = {}
    for plate, code in ROWS:
        n, n_priced, amount = out.get(plate, (0, 0, 0.0))
        rate = fine.get(code)
        out[plate] = (n + 1, n_priced + (rate is not None), amount + (rate or 0.0))
    return out


@pytest.mark.parametrize("price_rows", [False, True])
def test_revenue_by_plate_matches_a_plain_sum(spark, price_rows):
    df = spark.createDataFrame(ROWS, "plate_id string, violation_code int")
    rates = average_fines(spark.createDataFrame(
        FINES, "violation_code int, fine_high_density int, fine_other int"))
    got = {r["plate_id"]: (r["n"], r["n_priced"], round(r["amount"], 9))
           for r in revenue_by(df, rates, ["plate_id"], price_rows=price_rows).collect()}
    assert got == {k: (n, p, round(a, 9)) for k, (n, p, a) in _expected().items()}
