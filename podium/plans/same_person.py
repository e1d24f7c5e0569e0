"""Athletes that the delivered rosters and the snapshot share under different numbers.

Two records may be one person when their names and birth dates are at most
MOST_EDITS typing errors apart. They are found by what errors can't have touched: a
text cut into more parts than there are errors keeps one part whole, at most as many
places away as letters were put in or left out. So only records that share such a part,
along with the birth date or some of it, and have nearly the same letters are compared.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.text import CONTROL_AND_SPACE
from podium.functions.values import parse_date
from podium.operators.once import compute_once
from podium.plans.quality import latest_athlete_lines
from podium.session import new_work_dir
from podium.sources.roster_lines import POSITION, csv_field_at

MOST_EDITS = 2
# Start and size of the parts of a birth date.
_DATE_PARTS = {"year": (1, 4), "month": (6, 2), "day": (9, 2)}
# The lowest bits of a key tell which letters the record has.
_LETTER_BITS = 24


def plain_name(name: Column | str) -> Column:
    """A name in upper case, with single spaces in place of commas and white space."""
    name = F.col(name) if isinstance(name, str) else name
    return F.upper(F.btrim(F.regexp_replace(name, f"[,{CONTROL_AND_SPACE}]+", " "), F.lit(" ")))


def _whole_parts(edits: int, with_errors: bool) -> list[dict[str, int | bool]]:
    """What can stay whole after ``edits`` errors in a name and the rest of MOST_EDITS in its birth date.

    The name is cut into ``parts``, of which the ``k``-th (from 0) is whole; of the date as
    many parts are. Names ``with_errors`` may be ``longer`` than the one that was cut, and have
    the part ``moved`` by some places.
    """
    found = []
    for longer in range(-edits, edits + 1) if with_errors else [0]:
        for k in range(edits + 1):
            # Errors before the part move it from the left, those after it from the right; k of them can't be before part k.
            low, high = max(-k, longer - (edits - k)), min(k, longer + (edits - k))
            for moved in range(low, high + 1) if with_errors else [0]:
                for whole in combinations(_DATE_PARTS, edits + 1):
                    dates = {part: part in whole for part in _DATE_PARTS}
                    found.append({"parts": edits + 1, "k": k, "longer": longer, "moved": moved, **dates})
    return found


def _keys(people: DataFrame, with_errors: bool) -> DataFrame:
    """``code`` and ``key`` of each thing that a record shares with every other at most MOST_EDITS errors away.

    One side of a comparison is taken ``with_errors``, the other without.
    """
    # A bit is set when an odd number of letters fall on it, so an error changes two at most.
    letters = F.expr(f"aggregate(split(name || birth, ''), 0L, (bits, c) -> bits ^ shiftleft(1L, pmod(hash(c), {_LETTER_BITS})))")
    ways = [way for edits in range(MOST_EDITS + 1) for way in _whole_parts(edits, with_errors)]
    # One short expression makes all keys; one for each would be more code than the JVM compiles.
    ways = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in way.items()]) for way in ways])
    rows = compute_once(people.select("code", "name", "birth"), letters=letters)
    rows = rows.select("*", F.explode(ways).alias("way")).select("code", "name", "birth", "letters", "way.*")

    # The parts are nearly equal, the last ones a letter longer.
    rows = rows.withColumn("length", F.length("name") - F.col("longer"))
    size, extra = F.floor(F.col("length") / F.col("parts")).cast("int"), F.col("k") - F.col("parts") + F.col("length") % F.col("parts")
    start = F.lit(1) + size * F.col("k") + F.greatest(F.lit(0), extra) + F.col("moved")
    rows = rows.withColumns({"start": start, "size": size + (extra >= 0).cast("int")})
    rows = rows.where("length > 0 and start >= 1 and start + size - 1 <= length + longer")

    dates = [F.when(F.col(part), F.substring("birth", *at)) for part, at in _DATE_PARTS.items()]
    key = F.xxhash64("parts", "k", "length", F.substring("name", F.col("start"), F.col("size")), *_DATE_PARTS, *dates)
    return rows.select("code", F.shiftleft(F.shiftright(key, _LETTER_BITS), _LETTER_BITS).bitwiseOR(F.col("letters")).alias("key"))


def candidate_pairs(roster: DataFrame, athletes: DataFrame) -> DataFrame:
    """``roster_code``, ``athlete_code`` and ``edits`` of all records at most MOST_EDITS typing errors apart.

    Both have ``code``, ``name`` and ``birth``, none of the texts null.
    """
    a = _keys(roster, with_errors=False).select(F.col("code").alias("roster_code"), F.col("key").alias("key_a"))
    b = _keys(athletes, with_errors=True).select(F.col("code").alias("athlete_code"), F.col("key").alias("key_b"))
    same_key = F.shiftright("key_a", _LETTER_BITS) == F.shiftright("key_b", _LETTER_BITS)
    near_letters = F.bit_count(F.col("key_a").bitwiseXOR(F.col("key_b"))) <= 2 * MOST_EDITS
    # Spark takes the keys for as few as the athletes, and without the hint would collect them all to send them to every executor.
    pairs = a.join(b.hint("merge"), same_key & near_letters).select("roster_code", "athlete_code")
    for side, people in (("a", roster), ("b", athletes)):
        texts = people.select(F.col("code").alias(f"code_{side}"), F.col("name").alias(f"name_{side}"), F.col("birth").alias(f"birth_{side}"))
        pairs = pairs.join(texts, F.col("roster_code" if side == "a" else "athlete_code").eqNullSafe(F.col(f"code_{side}")))
    edits = F.levenshtein("name_a", "name_b") + F.levenshtein("birth_a", "birth_b")
    return pairs.select("roster_code", "athlete_code", edits.alias("edits")).where(F.col("edits") <= MOST_EDITS).distinct()


def _saved(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that later steps don't repeat the work behind it."""
    path = new_work_dir(spark, "same_person")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def choose_matches(spark: SparkSession, pairs: DataFrame) -> DataFrame:
    """The pairs in which both records have fewer edits than in any other, taken out round by round until none is left.

    Nobody is matched twice, and ties stay unmatched.
    """
    rest, matches = _saved(spark, pairs), None
    while True:
        found = rest
        for side in ("roster_code", "athlete_code"):
            counts = [F.count_if(F.col("edits") == n).alias(f"with_{n}") for n in range(MOST_EDITS + 1)]
            # The fewest edits of each record, unless several of its pairs have them.
            fewest = F.coalesce(*[F.when(F.col(f"with_{n}") > 0, F.struct(F.lit(n).alias("n"), F.col(f"with_{n}").alias("pairs"))) for n in range(MOST_EDITS + 1)])
            clear = rest.groupBy(side).agg(*counts).select(side, fewest.alias("fewest")).where("fewest.pairs = 1")
            found = found.join(clear, side).where("edits = fewest.n").drop("fewest")
        found = _saved(spark, found.select("roster_code", "athlete_code", "edits"))
        matches = found if matches is None else matches.unionByName(found)
        if found.isEmpty():
            return matches
        for side in ("roster_code", "athlete_code"):
            rest = rest.join(found.select(side), side, "left_anti")
        rest = _saved(spark, rest.select("roster_code", "athlete_code", "edits"))


def same_person_matches(spark: SparkSession, lines: DataFrame, athletes: DataFrame) -> DataFrame:
    """One row for each athlete on the current roster who is surely also in the snapshot: both codes and the edits between them.

    Records without a name or a valid birth date are left out.
    """
    def known(df: DataFrame, name: Column, birth: Column) -> DataFrame:
        people = compute_once(df, name=plain_name(name), birth=birth).select("code", "name", "birth")
        return _saved(spark, people.where((F.col("name") != "") & parse_date("birth").isNotNull()))

    read = lambda field: csv_field_at("line", POSITION[field])
    roster = known(latest_athlete_lines(lines).select("code", "line"), read("name"), read("birth_date"))
    snapshot = athletes.select(F.col("athlete_code").alias("code"), F.col("name").alias("full_name"), "birth_date")
    return choose_matches(spark, candidate_pairs(roster, known(snapshot, F.col("full_name"), F.col("birth_date"))))
