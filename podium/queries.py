"""Every report as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the roster tables as Parquet
(``roster_lines``, ``roster_files``, ``athletes``, ``delegations``,
``entry_lists``). Each function reads what it needs and returns the report as a
DataFrame. Most are lazy; the streams, the key/value round trip, the clusters
and the gender model run jobs when called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.functions.values import GAMES_OPENING_DAY
from podium.plans import (
    athlete_sketches,
    daily_roster,
    nightly_load,
    participation,
    quality,
    record_history,
    report_text,
    roster_jobs,
    same_person,
    shared_pass,
    snapshot,
    statistics,
    suspect_measures as suspects,
)
from podium.session import new_work_dir
from podium.streaming import load_watch, roster_stream
from podium.sources.tables import (
    ATHLETES,
    DELEGATIONS,
    ENTRY_LISTS,
    ROSTER_FILES,
    ROSTER_LINES,
    read_table,
    table_path,
)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ROSTER_LINES)


def split_roster_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster lines cut at every comma into named text fields."""
    return roster_jobs.split_roster_lines(_lines(spark, tables_dir))


def parse_roster_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster lines cut as CSV into named text fields."""
    return roster_jobs.parse_roster_csv(_lines(spark, tables_dir))


def athletes_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster lines per country as delivered."""
    return roster_jobs.athletes_per_country(_lines(spark, tables_dir))


def min_height(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest plausible height."""
    return roster_jobs.min_height(_lines(spark, tables_dir))


def max_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest weight."""
    return roster_jobs.max_weight(_lines(spark, tables_dir))


def youngest_birth_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birth date of the youngest athlete."""
    return roster_jobs.youngest_birth_date(_lines(spark, tables_dir))


def mean_height(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean positive height."""
    return roster_jobs.mean_height(_lines(spark, tables_dir))


def female_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of women per nationality, with report label."""
    return roster_jobs.female_share_by_country(_lines(spark, tables_dir))


def male_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of men per nationality, untrimmed, with report label."""
    return roster_jobs.male_share_by_country(_lines(spark, tables_dir))


def tallest_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tallest athlete of each country."""
    return roster_jobs.tallest_by_country(_lines(spark, tables_dir))


def athlete_ages(spark: SparkSession, tables_dir: str, as_of: str = GAMES_OPENING_DAY) -> DataFrame:
    """Age of every athlete line on ``as_of``."""
    return roster_jobs.athlete_ages(_lines(spark, tables_dir), as_of)


def mean_age(spark: SparkSession, tables_dir: str, as_of: str = GAMES_OPENING_DAY) -> DataFrame:
    """Mean whole-year age on ``as_of``."""
    return roster_jobs.mean_age(_lines(spark, tables_dir), as_of)


def athlete_bmi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BMI of every athlete line with valid measures."""
    return roster_jobs.athlete_bmi(_lines(spark, tables_dir))


def mean_bmi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the per-line BMIs."""
    return roster_jobs.mean_bmi(_lines(spark, tables_dir))


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ROSTER_FILES)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster lines that cannot serve as athlete records, with the reason."""
    return quality.quarantine_bad_lines(_lines(spark, tables_dir))


def file_completeness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Announced roster files against the lines actually received."""
    return quality.file_completeness_check(_files(spark, tables_dir), _lines(spark, tables_dir))


def latest_athlete_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current roster line per athlete code."""
    return quality.latest_athlete_lines(_lines(spark, tables_dir))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster lines delivered more than once with identical text."""
    return quality.duplicate_lines(_lines(spark, tables_dir))


def conflicting_athlete_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athlete codes whose deliveries disagree on height or weight."""
    return quality.conflicting_athlete_records(_lines(spark, tables_dir))


def unknown_delegation_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delegation codes in use but missing from the delegation list."""
    return quality.unknown_delegation_codes(
        _lines(spark, tables_dir),
        _files(spark, tables_dir),
        read_table(spark, tables_dir, DELEGATIONS),
    )


def _athletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ATHLETES)


def country_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country summary of the athlete snapshot."""
    return snapshot.country_profile(_athletes(spark, tables_dir))


def tallest_by_country_and_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tallest athlete per country and gender."""
    return snapshot.tallest_by_country_and_gender(_athletes(spark, tables_dir))


def shortest_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortest athlete per country."""
    return snapshot.shortest_by_country(_athletes(spark, tables_dir))


def youngest_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Youngest athlete per country."""
    return snapshot.youngest_by_country(_athletes(spark, tables_dir))


def oldest_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oldest athlete per country."""
    return snapshot.oldest_by_country(_athletes(spark, tables_dir))


def athletes_per_discipline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head count and gender split per discipline."""
    return snapshot.athletes_per_discipline(_athletes(spark, tables_dir))


def discipline_body_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean measures per discipline and gender."""
    return snapshot.discipline_body_profile(_athletes(spark, tables_dir))


def heaviest_by_discipline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heaviest athlete per discipline."""
    return snapshot.heaviest_by_discipline(_athletes(spark, tables_dir))


def age_band_counts_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes per country and five-year age band."""
    return snapshot.age_band_counts_by_country(_athletes(spark, tables_dir))


def bmi_category_counts_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes per country and BMI category."""
    return snapshot.bmi_category_counts_by_country(_athletes(spark, tables_dir))


def country_nationality_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes whose delegation country differs from their nationality."""
    return snapshot.country_nationality_mismatch(_athletes(spark, tables_dir))


def shared_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names carried by more than one athlete."""
    return snapshot.shared_names(_athletes(spark, tables_dir))


def top_countries_by_athletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten countries with the most athletes."""
    return snapshot.top_countries_by_athletes(_athletes(spark, tables_dir))


def mean_age_by_country_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean whole-year age per country and gender."""
    return snapshot.mean_age_by_country_gender(_athletes(spark, tables_dir))


def athletes_per_birth_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes per birth year."""
    return snapshot.athletes_per_birth_year(_athletes(spark, tables_dir))


def measurement_coverage_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable measurements per delegation code."""
    return snapshot.measurement_coverage_by_country(_athletes(spark, tables_dir))


def athletes_per_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head count and gender shares per continent."""
    return snapshot.athletes_per_continent(
        _athletes(spark, tables_dir), read_table(spark, tables_dir, DELEGATIONS)
    )


def gender_value_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored gender spellings and how they are read."""
    return snapshot.gender_value_variants(_athletes(spark, tables_dir))


def all_reports_text(spark: SparkSession, tables_dir: str, as_of: str = GAMES_OPENING_DAY) -> DataFrame:
    """Every report line the ten roster jobs write, tagged with the job."""
    return shared_pass.all_reports_text(_lines(spark, tables_dir), as_of)


def key_value_roundtrip(spark: SparkSession, tables_dir: str, as_of: str = GAMES_OPENING_DAY) -> DataFrame:
    """Per-athlete ages written as key/value text under the checkpoint folder and read back."""
    folder = new_work_dir(spark, "key_value_roundtrip")
    return report_text.key_value_roundtrip(spark, _lines(spark, tables_dir), folder, as_of)


def approx_height_quantiles_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate height quartiles per country."""
    return statistics.approx_height_quantiles_by_country(_athletes(spark, tables_dir))


def approx_distinct_names_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct names per delegation in the raw lines."""
    return statistics.approx_distinct_names_by_country(_lines(spark, tables_dir))


def approx_median_age_by_discipline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median age per discipline."""
    return statistics.approx_median_age_by_discipline(_athletes(spark, tables_dir))


def weight_on_height_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-gender least-squares line of weight on height."""
    return statistics.weight_on_height_fit(_athletes(spark, tables_dir))


def impute_missing_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing weights estimated from height with the per-gender fit."""
    return statistics.impute_missing_weight(_athletes(spark, tables_dir))


def body_measure_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four body-type clusters of height and weight."""
    return statistics.body_measure_clusters(_athletes(spark, tables_dir))


def gender_from_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted gender for athletes whose gender field is unrecognised."""
    return statistics.gender_from_measures(_athletes(spark, tables_dir))


def _stream(name: str, spark: SparkSession, tables_dir: str) -> DataFrame:
    source = table_path(tables_dir, ROSTER_LINES)
    return roster_stream.run_stream_report(spark, name, source, new_work_dir(spark, name))


def athletes_per_country_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country head count kept up to date as roster lines stream in."""
    return _stream("athletes_per_country_stream", spark, tables_dir)


def tallest_by_country_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tallest athlete per country kept up to date as roster lines stream in."""
    return _stream("tallest_by_country_stream", spark, tables_dir)


def mean_bmi_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running mean BMI over streamed roster lines."""
    return _stream("mean_bmi_stream", spark, tables_dir)


def lines_per_file_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received and usable lines per roster file as loads stream in."""
    return _stream("lines_per_file_stream", spark, tables_dir)


def hourly_load_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines loaded per hour and delegation as they stream in."""
    return _stream("hourly_load_counts_stream", spark, tables_dir)


def current_roster_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current line per athlete code, upserted as roster lines stream in."""
    return _stream("current_roster_stream", spark, tables_dir)


def clean_athlete_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster lines that pass every quarantine check, as named athlete fields."""
    return quality.clean_athlete_lines(_lines(spark, tables_dir))


def athletes_per_country_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster lines per country with quoted commas honoured."""
    return quality.athletes_per_country_csv(_lines(spark, tables_dir))


def current_athletes_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes per country on the current roster, one line per athlete code."""
    return quality.current_athletes_per_country(_lines(spark, tables_dir))


def reloaded_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster lines loaded more than once, with the delay since the file's delivery."""
    return quality.reloaded_lines(_lines(spark, tables_dir), _files(spark, tables_dir))


def lines_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received, distinct, header and blank lines and load times per roster file."""
    return quality.lines_per_file(_lines(spark, tables_dir))


def weekly_roster_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes added, dropped and re-measured between squad lists, per delegation and week."""
    return participation.weekly_roster_changes(read_table(spark, tables_dir, ENTRY_LISTS))


def participation_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes per delegation, discipline and gender with all subtotals."""
    return participation.participation_table(_athletes(spark, tables_dir))


def event_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of events that share athletes."""
    return participation.event_clashes(_athletes(spark, tables_dir))


def athlete_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each athlete's roster line with the period in which it was current."""
    return record_history.record_history(_lines(spark, tables_dir)).select(*record_history.COLUMNS)


def suspect_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heights and weights far outside the usual range, with heights typed in metres corrected."""
    return suspects.suspect_measures(_athletes(spark, tables_dir))


def overdue_files_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Announced files that did not start to load within a day, from announcements and lines as they stream in."""
    files, lines = (table_path(tables_dir, name) for name in (ROSTER_FILES, ROSTER_LINES))
    return load_watch.run_overdue_files(spark, files, lines, new_work_dir(spark, "overdue_files_stream"))


def load_bursts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each delegation's lines were loaded without longer pauses, as they stream in."""
    return load_watch.run_load_bursts(spark, table_path(tables_dir, ROSTER_LINES), new_work_dir(spark, "load_bursts_stream"))


def nightly_roster_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every line of each roster file when it was loaded."""
    work_dir = new_work_dir(spark, "nightly_roster_load")
    nightly_load.load_night(spark, table_path(tables_dir, ROSTER_LINES), work_dir)
    return nightly_load.loaded_files(spark, work_dir)


def roster_on_each_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delegation's roster as it stood at the end of every day."""
    return daily_roster.roster_on_each_day(_lines(spark, tables_dir))


def distinct_athletes_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of different athletes per delegation in the four weeks up to each day, from daily sketches."""
    sketches = athlete_sketches.daily_sketches(_lines(spark, tables_dir), _files(spark, tables_dir))
    return athlete_sketches.distinct_athletes(sketches)


def same_person_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes that the delivered rosters and the snapshot share under different numbers."""
    return same_person.same_person_matches(spark, _lines(spark, tables_dir), _athletes(spark, tables_dir))
