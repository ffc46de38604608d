"""Queries over laureate documents: each laureate carries an array of prizes, and each prize
an optional array of affiliations.

The filters are Column predicates over the nested arrays (see ``quarry.functions.documents``),
so documents are tested in place; arrays are exploded only where the result has one row per
element. Text fields compare exactly (case-sensitive, by code point), years are strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.documents import any_element, any_nested, array_size, distinct_sorted, nested_values
from quarry.sources.tables import read_table


def _laureates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "laureates")


PRIZES_CTE = """
WITH prize AS (
    SELECT id, firstname, surname, gender, pos, p.year AS year, p.category AS category, p.share AS share,
           p.motivation AS motivation, p.affiliations AS affiliations
    FROM (SELECT id, firstname, surname, gender, unnest(prizes) AS p, generate_subscripts(prizes, 1) AS pos
          FROM laureates)),
aff AS (SELECT id, pos, a.name AS name, a.city AS city, a.country AS country
        FROM (SELECT id, pos, unnest(affiliations) AS a FROM prize))
"""


def laureate_prize_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per prize with chosen laureate fields, its 1-based position and affiliation count."""
    rows = _laureates(spark, root).select("id", "firstname", "surname", "gender",
                                          F.posexplode("prizes").alias("pos", "p"))
    return rows.select("id", "firstname", "surname", "gender", (F.col("pos") + 1).cast("int").alias("prize_pos"),
                       F.col("p.year").alias("year"), F.col("p.category").alias("category"),
                       F.col("p.share").alias("share"), F.col("p.motivation").alias("motivation"),
                       array_size(F.col("p.affiliations")).cast("int").alias("affiliations"))


LAUREATE_PRIZE_ROWS_SQL = PRIZES_CTE + """
SELECT id, firstname, surname, gender, CAST(pos AS INTEGER) AS prize_pos, year, category, share, motivation,
       CAST(COALESCE(len(affiliations), 0) AS INTEGER) AS affiliations
FROM prize
"""


def laureates_affiliated_abroad(spark: SparkSession, root: str, country: str = "Norvia") -> DataFrame:
    """Laureates born in ``country`` with no prize affiliation in it."""
    df = _laureates(spark, root)
    abroad = ~any_nested(F.col("prizes"), "affiliations", lambda a: a["country"] == country)
    return df.where((F.col("bornCountry") == country) & abroad).select("id", "firstname", "surname")


LAUREATES_AFFILIATED_ABROAD_SQL = PRIZES_CTE + """
SELECT id, firstname, surname FROM laureates
WHERE bornCountry = 'Norvia' AND id NOT IN (SELECT id FROM aff WHERE country = 'Norvia')
"""


def laureates_without_birth_date(spark: SparkSession, root: str) -> DataFrame:
    """Laureates whose birth date field is null (placeholder dates count as present)."""
    return _laureates(spark, root).where(F.col("born").isNull()).select("id", "gender", "firstname")


LAUREATES_WITHOUT_BIRTH_DATE_SQL = "SELECT id, gender, firstname FROM laureates WHERE born IS NULL"


def laureates_with_three_prizes(spark: SparkSession, root: str, at_least: int = 3) -> DataFrame:
    """Laureates whose prizes array has an element at position ``at_least``."""
    n = array_size(F.col("prizes"))
    return _laureates(spark, root).where(n >= at_least).select("id", "firstname", n.cast("int").alias("prizes"))


LAUREATES_WITH_THREE_PRIZES_SQL = """
SELECT id, firstname, CAST(len(prizes) AS INTEGER) AS prizes FROM laureates WHERE len(prizes) >= 3
"""


def laureate_category_presence(spark: SparkSession, root: str,
                               pair: tuple[str, str] = ("physics", "chemistry")) -> DataFrame:
    """Per category: laureates with a prize in it and without; plus one row for either of a pair."""
    df = _laureates(spark, root)
    total = df.agg(F.count(F.lit(1))).scalar()
    per_laureate = df.select("id", F.explode(F.array_distinct(F.transform("prizes", lambda p: p["category"])))
                             .alias("category")).where(F.col("category").isNotNull())
    per_category = per_laureate.groupBy("category").agg(F.count(F.lit(1)).alias("with_any"))
    either = df.agg(F.count_if(any_element(F.col("prizes"), lambda p: p["category"].isin(*pair)))
                    .alias("with_any")).select(F.lit("|".join(pair)).alias("category"), "with_any")
    both = per_category.unionByName(either)
    return both.select("category", "with_any", (total - F.col("with_any")).alias("with_none"))


LAUREATE_CATEGORY_PRESENCE_SQL = PRIZES_CTE + """,
c AS (SELECT category, COUNT(DISTINCT id) AS with_any FROM prize GROUP BY category
      UNION ALL
      SELECT 'physics|chemistry', COUNT(DISTINCT id) FROM prize WHERE category IN ('physics', 'chemistry'))
SELECT category, with_any, (SELECT COUNT(*) FROM laureates) - with_any AS with_none FROM c
"""


def shared_physics_before_1945(spark: SparkSession, root: str) -> DataFrame:
    """Laureates with one prize meeting all conditions against those meeting each in some prize."""
    def is_physics(p):
        return p["category"] == "physics"

    def shared(p):
        return p["share"] != "1"

    def early(p):
        return p["year"] < "1945"

    prizes = F.col("prizes")
    same = any_element(prizes, lambda p: is_physics(p) & shared(p) & early(p))
    apart = any_element(prizes, is_physics) & any_element(prizes, shared) & any_element(prizes, early)
    return _laureates(spark, root).agg(F.count_if(same).alias("same_element"),
                                       F.count_if(apart).alias("any_elements"))


SHARED_PHYSICS_BEFORE_1945_SQL = PRIZES_CTE + """
SELECT (SELECT COUNT(DISTINCT id) FROM prize WHERE category = 'physics' AND share <> '1' AND year < '1945')
           AS same_element,
       (SELECT COUNT(*) FROM laureates l
        WHERE l.id IN (SELECT id FROM prize WHERE category = 'physics')
          AND l.id IN (SELECT id FROM prize WHERE share <> '1')
          AND l.id IN (SELECT id FROM prize WHERE year < '1945')) AS any_elements
"""


def org_prize_ratio(spark: SparkSession, root: str, year: str = "1945") -> DataFrame:
    """Organisations with a prize before ``year``, in or after it, and the share of the latter."""
    df = _laureates(spark, root).where(F.col("gender") == "org")
    counts = df.agg(F.count_if(any_element(F.col("prizes"), lambda p: p["year"] < year)).alias("n_before"),
                    F.count_if(any_element(F.col("prizes"), lambda p: p["year"] >= year)).alias("n_in_or_after"))
    both = F.col("n_in_or_after") + F.col("n_before")
    return counts.select("n_before", "n_in_or_after",
                         F.when(both > 0, F.col("n_in_or_after").cast("double") / both).alias("ratio"))


ORG_PRIZE_RATIO_SQL = PRIZES_CTE + """,
c AS (SELECT COUNT(DISTINCT id) FILTER (WHERE year < '1945') AS n_before,
             COUNT(DISTINCT id) FILTER (WHERE year >= '1945') AS n_in_or_after FROM prize WHERE gender = 'org')
SELECT n_before, n_in_or_after,
       CASE WHEN n_before + n_in_or_after > 0 THEN CAST(n_in_or_after AS DOUBLE) / (n_in_or_after + n_before) END AS ratio
FROM c
"""


def prize_categories_of_share4_laureates(spark: SparkSession, root: str, share: str = "4") -> DataFrame:
    """Distinct categories of all prizes of laureates having some prize with the given share."""
    picked = _laureates(spark, root).where(any_element(F.col("prizes"), lambda p: p["share"] == share))
    return picked.select(F.explode(F.transform("prizes", lambda p: p["category"])).alias("category")).distinct()


PRIZE_CATEGORIES_OF_SHARE4_LAUREATES_SQL = PRIZES_CTE + """
SELECT DISTINCT category FROM prize WHERE id IN (SELECT id FROM prize WHERE share = '4')
"""


def prize_missing_categories(spark: SparkSession, root: str, baseline_year: str = "1901") -> DataFrame:
    """For each prize year, the baseline categories (those of ``baseline_year``) it lacks.

    The baseline is the handful of distinct categories of one year (bounded by the category
    domain, not by the data), fetched once as a literal list; the per-year work stays
    distributed, and each year's set holds at most the baseline's categories.
    """
    prizes = _laureates(spark, root).select(F.inline("prizes")).select("year", "category")
    baseline = sorted(r[0] for r in prizes.where((F.col("year") == baseline_year) & F.col("category").isNotNull())
                      .select("category").distinct().collect())
    wanted = F.array(*[F.lit(c) for c in baseline]) if baseline else F.array().cast("array<string>")
    in_base = prizes.where(F.col("category").isin(baseline))
    per_year = in_base.groupBy("year").agg(F.collect_set("category").alias("_seen"))
    missing = F.array_sort(F.array_except(wanted, F.col("_seen")))
    return per_year.select("year", missing.alias("missing")).where(F.size("missing") > 0)


PRIZE_MISSING_CATEGORIES_SQL = PRIZES_CTE + """,
base AS (SELECT DISTINCT category FROM prize WHERE year = '1901'),
years AS (SELECT DISTINCT year FROM prize WHERE category IN (SELECT category FROM base)),
miss AS (SELECT y.year, b.category FROM years y, base b
         WHERE NOT EXISTS (SELECT 1 FROM prize p WHERE p.year = y.year AND p.category = b.category))
SELECT year, list_sort(list(category)) AS missing FROM miss GROUP BY year
"""

# Text patterns tested on birth countries: (name, kind, text).
COUNTRY_PATTERNS = [("contains", "contains", "land"), ("contains_i", "icontains", "LAND"),
                    ("starts", "starts", "Nor"), ("ends", "ends", "ia")]


def born_country_pattern_matches(spark: SparkSession, root: str) -> DataFrame:
    """Distinct birth countries matching each text pattern, tested in one pass."""
    c = F.col("bornCountry")
    tests = {"contains": lambda t: c.contains(t), "icontains": lambda t: F.lower(c).contains(t.lower()),
             "starts": lambda t: c.startswith(t), "ends": lambda t: c.endswith(t)}
    hits = F.array(*[F.when(tests[kind](text), F.lit(name)) for name, kind, text in COUNTRY_PATTERNS])
    countries = _laureates(spark, root).select("bornCountry").where(c.isNotNull()).distinct()
    return (countries.select(F.explode(hits).alias("pattern"), F.col("bornCountry").alias("country"))
            .where(F.col("pattern").isNotNull()))


BORN_COUNTRY_PATTERN_MATCHES_SQL = """
SELECT DISTINCT 'contains' AS pattern, bornCountry AS country FROM laureates WHERE bornCountry LIKE '%land%'
UNION ALL SELECT DISTINCT 'contains_i', bornCountry FROM laureates WHERE bornCountry ILIKE '%land%'
UNION ALL SELECT DISTINCT 'starts', bornCountry FROM laureates WHERE starts_with(bornCountry, 'Nor')
UNION ALL SELECT DISTINCT 'ends', bornCountry FROM laureates WHERE ends_with(bornCountry, 'ia')
"""


def laureate_array_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals of documents, prize elements and affiliation elements, and prizes without any."""
    prizes = F.col("prizes")
    aff_sizes = F.transform(prizes, lambda p: array_size(p["affiliations"]))
    per_doc = _laureates(spark, root).select(
        array_size(prizes).alias("_p"),
        F.aggregate(aff_sizes, F.lit(0), lambda acc, x: acc + x).alias("_a"),
        F.size(F.filter(aff_sizes, lambda x: x == 0)).alias("_none"))
    return per_doc.agg(F.count(F.lit(1)).alias("laureates"), F.sum("_p").cast("bigint").alias("prizes"),
                       F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("affiliations"),
                       F.coalesce(F.sum("_none"), F.lit(0)).cast("bigint").alias("prizes_without_affiliation"))


LAUREATE_ARRAY_TOTALS_SQL = PRIZES_CTE + """
SELECT (SELECT COUNT(*) FROM laureates) AS laureates, (SELECT COUNT(*) FROM prize) AS prizes,
       (SELECT COUNT(*) FROM aff) AS affiliations,
       (SELECT COUNT(*) FROM prize WHERE COALESCE(len(affiliations), 0) = 0) AS prizes_without_affiliation
"""


def earliest_physics_prizes(spark: SparkSession, root: str, k: int = 5, category: str = "physics") -> DataFrame:
    """The ``k`` earliest prizes of a category, by year, laureate id and position; sort before cap."""
    rows = (_laureates(spark, root).select("id", "firstname", "surname", F.posexplode("prizes").alias("pos", "p"))
            .where(F.col("p.category") == category)
            .select(F.col("p.year").alias("year"), "id", "pos", "firstname", "surname"))
    top = rows.orderBy("year", "id", "pos").limit(k)
    # At most k rows remain.
    order = Window.orderBy("year", "id", "pos")
    return top.select(F.row_number().over(order).alias("position"), "year", "id", "firstname", "surname")


EARLIEST_PHYSICS_PRIZES_SQL = PRIZES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY year, id, pos) AS INTEGER) AS position, year, id, firstname, surname
FROM prize WHERE category = 'physics' ORDER BY year, id, pos LIMIT 5
"""


def died_country_range(spark: SparkSession, root: str, above: str = "Brisca", up_to: str = "Kestland") -> DataFrame:
    """Laureates whose death country lies in (above, up_to], compared by code point."""
    c = F.col("diedCountry")
    return _laureates(spark, root).where((c > above) & (c <= up_to)).select("id", "diedCountry")


DIED_COUNTRY_RANGE_SQL = """
SELECT id, diedCountry FROM laureates WHERE diedCountry > 'Brisca' AND diedCountry <= 'Kestland'
"""


def person_laureate_countries(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Match persons, project birth and affiliation countries, sort by id, keep the first ``k``."""
    matched = _laureates(spark, root).where(F.col("gender") != "org")
    projected = matched.select("id", "bornCountry",
                               distinct_sorted(nested_values(F.col("prizes"), "affiliations", "country"))
                               .alias("countries"))
    return projected.orderBy("id").limit(k)


PERSON_LAUREATE_COUNTRIES_SQL = PRIZES_CTE + """,
picked AS (SELECT id, bornCountry FROM laureates WHERE gender <> 'org' ORDER BY id LIMIT 3)
SELECT p.id, p.bornCountry,
       COALESCE((SELECT list_sort(list(DISTINCT country)) FROM aff WHERE aff.id = p.id AND country IS NOT NULL),
                CAST([] AS VARCHAR[])) AS countries
FROM picked p
"""
