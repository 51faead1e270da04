"""The report from raw releases, on records made up for the test."""

from __future__ import annotations

from surveytab.plans.releases import report_from_raw_releases


def test_shares_rejects_and_counts(spark, tmp_path):
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    layout = [("R1", n, s, w, t) for n, s, w, t in (("UF", 1, 2, True), ("V4010", 3, 4, True), ("V1028", 7, 4, False))]
    spark.createDataFrame(layout, "release string, name string, start int, width int, is_text boolean").write.parquet(f"{root}/layout_fields.parquet")
    names = "UF string, Nome_UF string, Cod_Municipio long, Nome_Municipio string"
    spark.createDataFrame([("35", "São Paulo", 1, "x")], names).write.parquet(f"{root}/municipalities.parquet")
    records = [b"351111 3.0", b"351111 3.0\r", b"352222 2.0", b"35     9.0", b"112222 1.0", b"351111****", b"351111", b"351111 3."]
    rows = [(i, "R1", r) for i, r in enumerate(records)] + [(99, "R9", b"351111 3.0")]
    lines = spark.createDataFrame(rows, "line_no long, release string, record binary")
    lines.write.parquet(f"{root}/microdata_lines.parquet")
    for _ in range(2):  # a rerun replaces the first
        table = {(r["uf"], r["n"]): (r["state"], r["share"]) for r in report_from_raw_releases(spark, root, out).collect()}
    assert table == {("35", 6.0): ("São Paulo", 0.75), ("35", 2.0): ("São Paulo", 0.25), ("11", 1.0): (None, 1.0)}
    rejected = {r["line_no"]: r["reason"] for r in spark.read.parquet(f"{out}/rejected").collect()}
    assert rejected == {5: "no weight", 6: "short record", 7: "short record", 99: "no layout"}
    counts = {r["release"]: (r["read"], r["used"], r["rejected"]) for r in spark.read.parquet(f"{out}/counts").collect()}
    assert counts == {"R1": (8, 5, 3), "R9": (1, 0, 1)}
