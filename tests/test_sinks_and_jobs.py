"""Text sinks, saved stages and the job runner, end to end on files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from podium.jobs import run_quarantine
from podium.plans import roster_jobs as rj
from podium.plans.report_text import JOB_NAMES, all_reports_text, key_value_roundtrip
from podium.plans.roster_runner import run_roster_jobs
from podium.sinks.text import (
    OverlappingPathError,
    guard_output,
    is_complete,
    materialize_stage,
    write_key_value,
    write_partitioned,
)
from podium.sources.tables import read_table
from podium.sources.text_files import read_key_value, read_roster_csv, read_roster_text

AS_OF = "2024-07-26"


@pytest.fixture(scope="module")
def roster_text_dir(spark, sf0001, tmp_path_factory):
    """The sf0.001 roster lines rendered as text files, one folder per roster file."""
    folder = str(tmp_path_factory.mktemp("rosters"))
    lines = read_table(spark, sf0001, "roster_lines")
    ordered = lines.repartition(4, "file_name").sortWithinPartitions("file_name", "line_no", "line_id")
    ordered.select("line").write.mode("overwrite").text(folder)
    return folder


def _lines_of(spark, folder):
    return sorted(r.value for r in spark.read.text(folder).collect())


def test_guard_refuses_every_spelling_of_a_folder(spark, tmp_path):
    folder = str(tmp_path / "in")
    for spelling in (folder, "file:" + folder, "file://" + folder, folder + "/", str(tmp_path / "x" / ".." / "in")):
        with pytest.raises(OverlappingPathError):
            guard_output(spelling, folder)
        with pytest.raises(OverlappingPathError):
            guard_output(folder + "/sub", spelling)


def test_quarantine_keeps_its_input_when_refused(spark, tmp_path):
    folder = str(tmp_path / "in")
    spark.createDataFrame([("1,x",)], "line string").write.parquet(folder)
    lines = spark.read.parquet(folder)
    for outputs in ((str(tmp_path / "q"), "file://" + folder), (str(tmp_path / "q"), "file://" + str(tmp_path / "q"))):
        with pytest.raises(OverlappingPathError):
            run_quarantine(spark, lines, folder, *outputs)
    assert lines.count() == 1


def test_guard_refuses_overlap(spark, tmp_path):
    guard_output(str(tmp_path / "out"), str(tmp_path / "in"))
    for out, inp in [
        (tmp_path / "in", tmp_path / "in"),
        (tmp_path, tmp_path / "in"),
        (tmp_path / "in" / "sub", tmp_path / "in"),
    ]:
        with pytest.raises(OverlappingPathError):
            guard_output(str(out), str(inp))


def test_key_value_round_trip(spark, tmp_path):
    # Made-up names with a tab, a semicolon and non-ASCII letters.
    df = spark.createDataFrame(
        [("ALVES Ana", 24), ("A;B", 3), ("Ñandú Ωmega", 40), ("tab\there", 7), ("", 1), ("a\u0085b\u2028c\u2029d\re", 9)],
        "name string, age long",
    )
    folder = str(tmp_path / "kv")
    write_key_value(df, folder, "name", "age")
    back = sorted((r.key, r.value) for r in read_key_value(spark, folder).collect())
    assert back == sorted((n, float(a)) for n, a in df.collect())


def test_partitioned_files_are_sorted_and_bounded(spark, tmp_path):
    df = spark.createDataFrame([(f"C{i % 13:02d}", str(i)) for i in range(200)], "country string, label string")
    folder = str(tmp_path / "share")
    write_partitioned(df, folder, "country", "label", 3)
    parts = [p for p in os.listdir(folder) if p.startswith("part-")]
    assert 1 <= len(parts) <= 3
    seen = {}
    for p in parts:
        keys = [line.split("\t")[0] for line in open(os.path.join(folder, p), encoding="utf-8").read().splitlines()]
        assert keys == sorted(keys)
        for k in set(keys):
            assert seen.setdefault(k, p) == p
    assert len(_lines_of(spark, folder)) == 200


def test_stage_is_reused_only_for_the_same_version(spark, tmp_path):
    folder = str(tmp_path / "stage")
    first = spark.createDataFrame([("a", 1)], "name string, age long")
    second = spark.createDataFrame([("b", 2)], "name string, age long")
    materialize_stage(spark, first, folder, "name", "age", "name", version="v1")
    assert is_complete(spark, folder)
    materialize_stage(spark, second, folder, "name", "age", "name", version="v1")
    assert _lines_of(spark, folder) == ["a\t1"]
    materialize_stage(spark, second, folder, "name", "age", "name", version="v2")
    assert _lines_of(spark, folder) == ["b\t2"]
    materialize_stage(spark, first, folder, "name", "age", "name")
    assert _lines_of(spark, folder) == ["a\t1"]


def test_rerun_with_new_input_or_day_changes_the_means(spark, tmp_path):
    source, out = tmp_path / "rosters", str(tmp_path / "reports")
    source.mkdir()
    # Made-up roster lines.
    row = "{},N{},n,t,Male,Athlete,BRA,Brazil,B,Brazil,B,BRA,200,{},judo,ev,{}\n"
    (source / "a.csv").write_text(row.format(1, 1, 80, "2000-07-26"))

    def means(as_of):
        run_roster_jobs(spark, read_roster_text(spark, str(source)), str(source), out, as_of)
        return [_lines_of(spark, os.path.join(out, job))[0].split("\t")[1] for job in ("mean_age", "mean_bmi")]

    assert means("2024-07-26") == ["24.0", "20.0"]
    assert means("2030-07-26") == ["30.0", "20.0"]
    (source / "b.csv").write_text(row.format(2, 2, 160, "2002-07-26"))
    assert means("2030-07-26") == ["29.0", "30.0"]


def test_stage_left_incomplete_is_rewritten(spark, tmp_path):
    folder = tmp_path / "stage"
    folder.mkdir()
    (folder / "part-00000.txt").write_text("stale\t9\n")
    df = spark.createDataFrame([("b", 2)], "name string, age long")
    materialize_stage(spark, df, str(folder), "name", "age", "name")
    assert _lines_of(spark, str(folder)) == ["b\t2"]


def test_text_source_reads_every_line(spark, sf0001, roster_text_dir):
    lines = read_roster_text(spark, roster_text_dir)
    assert lines.count() == read_table(spark, sf0001, "roster_lines").count()
    assert set(lines.columns) == {"line", "file_name"}


def test_job_runner_writes_every_report(spark, sf0001, roster_text_dir, tmp_path):
    lines = read_roster_text(spark, roster_text_dir)
    out = run_roster_jobs(spark, lines, roster_text_dir, str(tmp_path / "reports"), AS_OF, share_files=3)
    assert sorted(out) == sorted(JOB_NAMES)
    table = read_table(spark, sf0001, "roster_lines")
    expected = {}
    for r in all_reports_text(table, AS_OF).collect():
        expected.setdefault(r.job, []).append(r.line)
    for job in JOB_NAMES:
        got = _lines_of(spark, out[job])
        if job == "mean_bmi":
            # The mean is taken over the BMIs as the stage prints them.
            [line] = got
            [want] = expected[job]
            assert float(line.split("\t")[1]) == pytest.approx(float(want.split("\t")[1]), rel=1e-6)
        else:
            assert got == sorted(expected.get(job, [])), job
    with pytest.raises(OverlappingPathError):
        run_roster_jobs(spark, lines, roster_text_dir, os.path.join(roster_text_dir, "x"), AS_OF)


def test_age_stage_is_sorted_by_name(spark, sf0001, roster_text_dir, tmp_path):
    lines = read_roster_text(spark, roster_text_dir)
    out = run_roster_jobs(spark, lines, roster_text_dir, str(tmp_path / "r"), AS_OF)
    parts = sorted(p for p in os.listdir(out["athlete_ages"]) if p.startswith("part-"))
    names = []
    for p in parts:
        names += [ln.rsplit("\t", 1)[0] for ln in open(os.path.join(out["athlete_ages"], p), encoding="utf-8").read().split("\n") if ln]
    assert names == sorted(names, key=lambda s: s.encode("utf-8"))


def test_key_value_roundtrip_matches_ages(spark, sf0001, tmp_path):
    table = read_table(spark, sf0001, "roster_lines")
    back = key_value_roundtrip(spark, table, str(tmp_path / "kv"), AS_OF)
    ages = rj.athlete_ages(table, AS_OF).select("name", F.col("age").cast("double"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, ages.collect()))


def test_csv_file_reader_honours_quotes(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    # Made-up roster lines; the second name holds a quoted comma.
    header = (
        "code,name,name_short,name_tv,gender,function,country_code,country,country_full,nationality,"
        "nationality_full,nationality_code,height,weight,disciplines,events,birth_date\n"
    )
    (folder / "roster.csv").write_text(
        "\ufeff" + header
        + '1,"SILVA, Jo",S J,x,Female,x,BRA,Brazil,x,Brazil,x,x,160,64,judo,ev,2000-07-26\n'
        + "\n"
        + header
        + ',,,,\n'
        + '3,"never closed,x,x\n'
        + "2,ALVES Ana,A A,x,Female,x,BRA,Brazil,x,Brazil,x,x,161,60,judo,ev,2001-01-01\r\n",
        encoding="utf-8",
    )
    df = read_roster_csv(spark, str(folder))
    got = sorted((r.name, r.country, r.height) for r in df.collect())
    assert got == [("ALVES Ana", "Brazil", "161"), ("SILVA, Jo", "Brazil", "160")]


def test_quarantine_job(spark, sf0001, tmp_path):
    table = read_table(spark, sf0001, "roster_lines")
    q_out, c_out = str(tmp_path / "quarantine"), str(tmp_path / "clean")
    counts = run_quarantine(spark, table, sf0001 + "/roster_lines.parquet", q_out, c_out)
    quarantined = spark.read.parquet(q_out).count()
    assert sum(counts.values()) == quarantined
    clean = spark.read.parquet(c_out)
    assert clean.count() + quarantined == rj.split_roster_lines(table).count()


def test_command_line_reports(spark, roster_text_dir, tmp_path):
    from podium.jobs import main

    out = str(tmp_path / "cli")
    assert main(["reports", "--input", roster_text_dir, "--output-root", out, "--as-of", AS_OF, "--share-files", "2"]) == 0
    assert sorted(os.listdir(out)) == sorted(JOB_NAMES)
    assert _lines_of(spark, os.path.join(out, "min_height"))[0].startswith("min height: \t")


def test_sorted_stage_splits_a_hot_name(spark, tmp_path):
    from podium.operators.ranking import sort_by_key

    # Made-up stage: one empty name holds most rows.
    rows = [("", i % 90) for i in range(3000)] + [(f"N{i:03d}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "name string, age long").repartition(6)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    # Small test data would otherwise be merged into one partition after the shuffle.
    spark.conf.set(key, "false")
    try:
        ordered = sort_by_key(df, "name")
        sizes = [n for n in ordered.rdd.glom().map(len).collect() if n]
        names = [r.name for r in ordered.collect()]
    finally:
        spark.conf.set(key, before)
    assert max(sizes) < 3000
    assert names == sorted(names)


def test_command_line_quarantine_and_upsert(spark, sf0001, tmp_path):
    from podium.jobs import main
    from podium.plans import quality

    table_path = os.path.join(sf0001, "roster_lines.parquet")
    q_out, c_out = str(tmp_path / "q"), str(tmp_path / "c")
    assert main(["quarantine", "--input", table_path, "--format", "parquet",
                 "--quarantine-out", q_out, "--clean-out", c_out]) == 0
    table = read_table(spark, sf0001, "roster_lines")
    assert spark.read.parquet(q_out).count() == quality.quarantine_bad_lines(table).count()

    arrivals = tmp_path / "arrivals"
    table.repartition(2).write.parquet(str(arrivals))
    work = str(tmp_path / "work")
    assert main(["upsert-roster", "--input", str(arrivals), "--work", work]) == 0
    from podium.streaming.roster_stream import read_published

    current = read_published(spark, os.path.join(work, "published"))
    assert current.count() == quality.latest_athlete_lines(table).count()


def test_saved_fit_drives_imputation(spark, sf0001, tmp_path):
    from podium.jobs import main
    from podium.plans import statistics

    athletes = os.path.join(sf0001, "athletes.parquet")
    fit_out, imputed = str(tmp_path / "fit"), str(tmp_path / "imputed")
    assert main(["fit-weights", "--athletes", athletes, "--fit-out", fit_out]) == 0
    assert main(["impute-weights", "--athletes", athletes, "--fit", fit_out, "--out", imputed]) == 0
    want = statistics.impute_missing_weight(read_table(spark, sf0001, "athletes"))
    got = spark.read.parquet(imputed)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_scan_delimited_cuts_every_comma(spark, tmp_path):
    from podium.sources.text_files import scan_delimited

    folder = tmp_path / "plain"
    folder.mkdir()
    # Made-up lines: a quoted comma, trailing empty fields, a comma-only line and a CRLF end.
    (folder / "a.csv").write_text('1,"A, B",x,,\n,,,\n\n2,C,y\r\n', encoding="utf-8")
    got = sorted(tuple(r.fields) for r in scan_delimited(spark, str(folder)).collect())
    assert got == sorted([("1", '"A', ' B"', "x"), ("",), ("",), ("2", "C", "y")])
