"""Hot keys: one contract or one loss value holding a third of all rows."""

import datetime

import pandas as pd
from pyspark.sql import functions as F

from riskdesk.operators import credit, storage


def test_running_inventory_with_one_huge_contract(spark):
    # made-up schedule: contract 1 holds a third of all legs, alternating sides
    start = datetime.date(2000, 1, 31)
    rows = []
    for c, n in ((1, 1500), (2, 1500), (3, 1500)):
        for i in range(1, n + 1 if c == 1 else 2):
            side = "inject" if i % 3 else "withdraw"
            rows.append((c, i, side, start + datetime.timedelta(days=(i * 37) % 4000)))
    for c in range(4, 1500):
        rows.append((c, 1, "inject", start))
        rows.append((c, 2, "withdraw", start + datetime.timedelta(days=30)))
    legs = spark.createDataFrame(rows, "contract_id bigint, leg_no int, side string, leg_date date")
    contracts = spark.range(1, 1500).select(
        F.col("id").alias("contract_id"), F.lit(5).cast("bigint").alias("injection_rate"),
        F.lit(3).cast("bigint").alias("withdrawal_rate"),
        F.lit(1000).cast("bigint").alias("max_inventory"))
    got = storage.inventory_check(legs, contracts).toPandas()
    frame = pd.DataFrame(rows, columns=["contract_id", "leg_no", "side", "leg_date"])
    frame["moved"] = frame["side"].map({"inject": 5, "withdraw": -3})
    frame = frame.sort_values(["contract_id", "leg_date", "leg_no"])
    frame["want"] = frame.groupby("contract_id")["moved"].cumsum()
    merged = got.merge(frame, on=["contract_id", "leg_no"])
    assert len(merged) == len(frame) == len(got)
    assert (merged["inventory_after"] == merged["want"]).all()
    assert (merged["over_capacity"] == (merged["want"] > 1000)).all()


def test_ranks_with_a_third_of_the_book_tied(spark):
    # made-up losses: one value shared by a third of the loans
    n = 3000
    rows = [(i, 100.0 if i % 3 == 0 else float((i * 7919) % 1000)) for i in range(n)]
    losses = spark.createDataFrame(rows, "customer_id long, expected_loss double")
    got = credit.rank_by_loss(losses).toPandas().set_index("customer_id")["loss_rank"]
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    expected = {cid: rank for rank, (cid, _) in enumerate(want, start=1)}
    assert len(got) == n
    assert all(got[cid] == r for cid, r in expected.items())
