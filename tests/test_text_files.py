"""CSV and JSON sources: exact values, the contract gate, and records that don't fit."""

from __future__ import annotations

import pytest

from buyerlens.operators.quality import ContractError
from buyerlens.plans.medallion import ingest_text_table, read_quarantined_records
from buyerlens.schemas import BRONZE_TRANSACTIONS, TRANSACTIONS_CONTRACT
from buyerlens.sources.versioned import VersionedTable

#: Made up for the test: white space, quotes, separators, line breaks, other scripts, null and empty text.
TEXTS = [None, "", " ", " a ", 'say "hi"', '"', '""', "a,b", "two\nlines", "old\rmac", "dos\r\nend", "\\", "\\n", "Ж é 字 😀", "null", "\t"]


def ingest(spark, source, target, fmt):
    return ingest_text_table(spark, str(source), str(target), TRANSACTIONS_CONTRACT, BRONZE_TRANSACTIONS, fmt)


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_values_survive_text_files(spark, tmp_path, fmt):
    amounts = [None, 0.1, 1e300, -5.0, 123456789.12, 5e-324]
    rows = [(f"t{i}", text, TEXTS[-i], amounts[i % len(amounts)], text) for i, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, BRONZE_TRANSACTIONS).coalesce(2)
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.select("date", "amount", "customer_id", "product_id", "transaction_id").write.options(**options).format(fmt).save(str(tmp_path / "in"))
    for _ in range(2):
        assert sorted(tuple(r) for r in ingest(spark, tmp_path / "in", tmp_path / "out", fmt).collect()) == sorted(rows)
    assert read_quarantined_records(spark, str(tmp_path / "out")).count() == 0


def test_records_that_do_not_fit_are_kept_with_a_reason(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "transaction_id,customer_id,date,amount,product_id,channel\n"
        "t1,c1,2024-01-01,12.5,p,pos\n"
        "t2,c1,2024-01-01,twelve,p,pos\n"
        "t3,c1\n"
        "t4,c1,2024-01-01,,p,pos\n"
    )
    (tmp_path / "a.json").write_text(
        '{"transaction_id": "t1", "customer_id": "c1", "amount": 12.5, "extra": 1}\n'
        '{"transaction_id": "t2", "customer_id": "c1", "amount": "twelve"}\n'
        '{"transaction_id": "t3", "custo\n'
        '{"transaction_id": "t4", "customer_id": null, "amount": null}\n'
    )
    for fmt in ("csv", "json"):
        target = tmp_path / f"out-{fmt}"
        kept = ingest(spark, tmp_path / f"a.{fmt}", target, fmt).collect()
        assert sorted((r.transaction_id, r.amount) for r in kept) == [("t1", 12.5), ("t4", None)], fmt
        rejected = {r.reason: r.record for r in read_quarantined_records(spark, str(target)).collect()}
        assert sorted(rejected) == ["amount is not a double", "not readable"], fmt
        assert "twelve" in rejected["amount is not a double"] and "t3" in rejected["not readable"], fmt


def test_contract_is_checked_before_any_write(spark, tmp_path):
    (tmp_path / "a.csv").write_text("transaction_id,date\nt1,2024-01-01\n")
    (tmp_path / "a.json").write_text('{"transaction_id": "t1", "Amount": 1}\n')
    for fmt in ("csv", "json"):
        with pytest.raises(ContractError, match="customer_id, amount"):
            ingest(spark, tmp_path / f"a.{fmt}", tmp_path / "out", fmt)
    (tmp_path / "b.csv").write_text("transaction_id,customer_id,amount\n")
    with pytest.raises(ContractError, match="no rows"):
        ingest(spark, tmp_path / "b.csv", tmp_path / "out", "csv")
    assert ingest(spark, tmp_path / "none.csv", tmp_path / "out", "csv") is None
    assert not VersionedTable(spark, str(tmp_path / "out")).exists()
