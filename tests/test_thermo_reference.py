"""Thermostat files read back from a folder, compared with reference SQL over the listing."""

import os

import duckdb

from occuflow.plans import thermo
from occuflow.plans.oracles import reference_sql


def _land(spark, tables_dir, root):
    # The test lands each listed file body as a real file (names with colons).
    for r in spark.read.parquet(f"{tables_dir}/thermo_files.parquet").dropDuplicates(["path"]).collect():
        target = os.path.join(root, r["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as f:
            f.write(r["body"])


def _rows(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_thermo_csv_scan_matches_reference_sql(spark, data_dir, tmp_path):
    tables_dir = os.path.join(data_dir, "odd")
    _land(spark, tables_dir, str(tmp_path))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW thermo_files AS SELECT * FROM read_parquet('{tables_dir}/thermo_files.parquet')")
    cur = con.execute(reference_sql()["thermo_csv_scan"])
    cols = [d[0] for d in cur.description]
    want = _rows(cur.fetchall())
    got = _rows(thermo.thermo_csv_scan(spark, str(tmp_path)).select(*cols).collect())
    assert len(got) == len(want) and got == want
