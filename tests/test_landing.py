"""Landing-zone ingest: files arriving over two runs are each appended once; a file
with a wrong header is set aside and reported."""

from __future__ import annotations

from mercato.sources.raw import write_csv_table
from mercato.streaming.landing import ingest_landing_zone, read_rejects
from tests import golden


def test_files_are_ingested_once_across_restarts(spark, tmp_path):
    headers = golden.raw_tables(spark)["order_headers"]
    landing, table = str(tmp_path / "landing"), str(tmp_path / "raw_orders")
    rejects, ckpt = str(tmp_path / "rejects"), str(tmp_path / "ckpt")

    def land(folder, df):
        write_csv_table(df.coalesce(1), f"{landing}/{folder}")

    land("a", headers.where("order_id IN ('o1', 'o2')"))
    land("b", headers.where("order_id = 'o3'"))
    first = ingest_landing_zone(spark, landing, table, rejects, ckpt)
    assert sorted(r["order_id"] for r in first.collect()) == ["o1", "o2", "o3"]

    land("c", headers.where("order_id IN ('o4', 'o5')"))
    land("bad", headers.drop("order_status"))
    again = ingest_landing_zone(spark, landing, table, rejects, ckpt)
    assert sorted(r["order_id"] for r in again.collect()) == ["o1", "o2", "o3", "o4", "o5"]
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, headers.collect()))
    bad = read_rejects(spark, rejects).collect()
    assert len(bad) == 1 and "order_status" in bad[0]["reason"] and "/bad/" in bad[0]["path"]

    # Nothing new: a third run adds nothing.
    assert ingest_landing_zone(spark, landing, table, rejects, ckpt).count() == 5


def test_files_with_wrong_values_are_set_aside(spark, tmp_path):
    """Two column orders, an invalid time, a short row and an empty file, which is passed over."""
    headers = golden.raw_tables(spark)["order_headers"]
    landing, table, rejects = (str(tmp_path / n) for n in ("landing zone", "raw_orders", "rejects"))
    write_csv_table(headers.where("order_id < 'o3'").coalesce(1), f"{landing}/a")
    write_csv_table(headers.where("order_id >= 'o3'").select(*headers.columns[::-1]).coalesce(1), f"{landing}/b")
    names = ",".join(headers.columns)
    made_up = {"time": f"{names}\no8,c1,shipped,2018-13-45 99:00:00,,,,\n", "short": f"{names}\no8,c1\n", "empty": ""}
    for name, text in made_up.items():
        (tmp_path / "landing zone" / f"{name}.csv").write_text(text)
    landed = ingest_landing_zone(spark, landing, table, rejects, str(tmp_path / "ckpt"))
    assert sorted(map(tuple, landed.collect())) == sorted(map(tuple, headers.collect()))
    reasons = {r["path"].rsplit("/", 1)[1]: r["reason"].split(":")[0] for r in read_rejects(spark, rejects).collect()}
    wrong = "values not of the declared types"
    assert reasons == {"time.csv": wrong, "short.csv": wrong}
