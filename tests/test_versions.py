"""Tables replaced as a whole, and jobs that do only what is left to do."""

import os

from pyspark.sql import DataFrameWriter

from berthlake.plans import facts_jobs, refresh
from berthlake.sources import archives, lake, versions
from test_archives import archives_df, made_up_archive


def numbers(spark, n):
    return spark.range(n).selectExpr("cast(id as string) as id")


def test_readers_keep_the_last_whole_version(spark, tmp_path):
    table = str(tmp_path / "t")
    assert versions.current_version(spark, table) is None
    first = versions.write_version(numbers(spark, 3), table, "three")
    second = versions.write_version(numbers(spark, 5), table, "five")
    assert versions.current_version(spark, table) == second and (second.rows, second.made_from) == (5, "five")
    assert versions.read_version(spark, second).count() == 5
    # A third write stops before its end, as when the machine is lost: data without a version file.
    numbers(spark, 9).write.parquet(f"{table}/v000003-dead")
    assert versions.current_versions(spark, str(tmp_path / "*")) == {f"file:{table}": versions.current_version(spark, table)}
    assert versions.current_version(spark, table) == second
    assert [p.rsplit("/", 1)[1] for p in versions.outdated(spark, table)] == [first.path.rsplit("/", 1)[1]]
    fourth = versions.write_version(numbers(spark, 0), table)
    assert fourth.path.rsplit("/", 1)[1].startswith("v000004") and fourth.rows == 0


def test_members_of_one_name_in_two_folders_both_land(spark, tmp_path):
    header = "IDCarga;Rio;ValorMovimentado\n"
    made_up = made_up_archive({"north/2022Carga_Rio.txt": header + "1;A;1\n", "south/2022Carga_Rio.txt": header + "2;B;2\n3;C;3\n",
                               "txt/2023Carga_Rio.txt": header + "4;D;4\n"})
    root = str(tmp_path / "lake")
    table = archives_df(spark, [(1, 2022, made_up)])
    from berthlake.plans import lake_jobs
    landed = {(r.table_name, r.batch): r.row_count for r in lake_jobs.land_archives(table, root, str(tmp_path / "s")).collect()}
    assert landed == {("Carga_Rio", "north.2022Carga_Rio"): 1, ("Carga_Rio", "south.2022Carga_Rio"): 2, ("Carga_Rio", "2023Carga_Rio"): 1}
    assert not any(r.replaced for r in archives.member_routing(table).collect())
    assert lake_jobs.build_trusted(spark, root).first().row_count == 4


def test_members_are_decoded_by_tasks_of_their_own(spark):
    made_up = made_up_archive({f"{year}Carga.txt": "IDCarga\n" + "1\n" * 200_000 for year in range(2010, 2016)})
    rows = archives.member_rows(archives.landed_members(archives_df(spark, [(1, 2022, made_up)])))
    tasks = rows.selectExpr("member", "spark_partition_id() as task").distinct().collect()
    assert len(tasks) == len({t.task for t in tasks}) == len({t.member for t in tasks}) == 6


def test_a_second_refresh_writes_only_what_changed(spark, sf0001, tmp_path):
    root, stage = str(tmp_path / "lake"), iter(range(9))
    table = archives.located_archives(spark.read.parquet(f"{sf0001}/archives.parquet"))
    run = lambda t: refresh.full_refresh(t, root, str(tmp_path / f"s{next(stage)}"))
    folders = lambda: {os.path.join(d, n) for d, names, _ in os.walk(root) for n in names if n.startswith("v0")}
    run(table)
    before, counts = folders(), sorted(map(str, facts_jobs.partition_counts(spark, root).collect()))
    run(table)
    assert folders() == before
    # Lose the berthing fact and one landed batch; the rest stays as it is, but for what is made from that batch.
    for lost in (facts_jobs.fact_path(root, "atracacao_fato"), lake.batch_path(root, "Carga_Rio", "2022Carga_Rio")):
        os.remove(versions.current_version(spark, lost).path.removeprefix("file:") + "/_version.json")
    run(table)
    assert {f.removeprefix(root).rsplit("/", 1)[0] for f in folders() - before} == {
        "/business/atracacao_fato", "/landing/Carga_Rio/2022Carga_Rio", "/trusted/Carga_Rio"}
    assert sorted(map(str, facts_jobs.partition_counts(spark, root).collect())) == counts


def test_a_task_sorts_no_rows_to_write_a_few_partitions(spark, tmp_path, monkeypatch):
    """It keeps their files open instead; a task with more partitions than that writes all of its rows too."""
    setting, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (seen.append(int(spark.conf.get(setting))), write(self, path)))
    before = spark.conf.get(setting)
    rows = [(i, None if i % 40 == 0 else str(i % 40), "jan") for i in range(400)]
    df = spark.createDataFrame(rows, "n int, ano string, mes string").coalesce(1)
    stored = versions.read_version(spark, versions.write_version(df, f"{tmp_path}/t", partition_by=("ano", "mes")), df.schema)
    assert sorted(map(tuple, stored.collect())) == rows
    assert seen == [versions.OPEN_FOLDERS] and 1 < seen[0] < 40 and spark.conf.get(setting) == before
