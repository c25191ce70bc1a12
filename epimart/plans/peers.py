"""Deaths of every authority beside those expected from the authorities most like it in ethnic make-up."""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import to_percent
from ..session import bounded_broadcast, cut_lineage
from .analytics import area_population
from .regional import day_counts
from .sqltext import with_ctes
from .staging import AUTHORITY_LIST_ROWS, LOCAL_SHARE_MEASURE, MAJOR_GROUP_TYPE, MAJOR_GROUPS, major_group_rows

PEERS = 5
AUTHORITY_LEVEL = "Local Authority"
# Shares are whole hundredths of a percent from -99999 to 99999. Shifted by this much, they fall into one cell of the
# widest grid, whose cells are 2^18 wide.
SHIFT = 100_000
WIDEST = 18
# Tasks that the reporting days are dealt over.
DAY_PARTS = 200


def ethnic_profiles(ethnicity_feed: DataFrame) -> DataFrame:
    """One row for every authority that has a share of each major group: ``areacode`` and the shares in hundredths of a percent.

    Of several figures the newest counts, then the greatest.
    """
    rows = major_group_rows(ethnicity_feed).where(F.col("geography_type") == AUTHORITY_LEVEL)
    figure = F.struct("time", (to_percent("value") * 100).cast("long").alias("share"))
    rows = rows.select(F.col("geography_code").alias("areacode"), "ethnicity", figure.alias("figure")).where("figure.share is not null")
    newest = [F.max(F.when(F.col("ethnicity") == g, F.col("figure")))["share"].alias(g) for g in MAJOR_GROUPS]
    return rows.groupBy("areacode").agg(*newest).dropna()


def nearest_peers(profiles: DataFrame, peers: int = PEERS) -> DataFrame:
    """The ``peers`` other authorities (all, if fewer) with the smallest sum of squared differences in share.

    Returns ``areacode`` and ``peer``. Ties go to the lower code. The search is exact, without comparing all pairs: grids of
    doubling width count the authorities of each cell, and the narrowest cell around an authority that holds enough others
    bounds the distance of its peers. It is then compared only with authorities in cells that near, by two of the shares.
    """
    shares = list(MAJOR_GROUPS)

    def cell(share: str, level: str = "level"):
        return F.expr(f"shiftright({share} + {SHIFT}, {level})")

    levels = F.explode(F.sequence(F.lit(0), F.lit(WIDEST))).alias("level")
    cells = profiles.select("areacode", *shares, levels).select("areacode", "level", *[cell(s).alias(s) for s in shares])
    full = cells.groupBy("level", *shares).agg(F.count("*").alias("n")).where((F.col("n") > peers) | (F.col("level") == WIDEST))
    level = cells.join(full, ["level", *shares]).groupBy("areacode").agg(F.min("level").alias("level"))

    reach = F.ceil(F.sqrt(F.lit(len(shares))) * F.expr("shiftleft(1L, level)"))
    plane = ("White", "Asian")
    searches = profiles.join(level, "areacode").withColumn("reach", reach)
    for share in plane:
        near = F.sequence(cell(f"greatest({share} - reach, -{SHIFT})"), cell(f"least({share} + reach, {SHIFT})"))
        searches = searches.withColumn(f"_{share}", F.explode(near))

    # Of authorities with the same shares, only the lowest codes can be peers.
    alike = Window.partitionBy(*shares).orderBy("areacode")
    others = profiles.withColumn("_n", F.row_number().over(alike)).where(F.col("_n") <= peers + 1)
    others = others.select(F.col("areacode").alias("peer"), *[F.col(s).alias(f"peer_{s}") for s in shares], levels)
    same_cell = [F.col(f"_{s}") == cell(f"peer_{s}", "o.level") for s in plane]
    pairs = searches.alias("s").join(others.alias("o"), reduce(and_, [F.col("s.level") == F.col("o.level"), *same_cell]))
    apart = reduce(add, [(F.col(s) - F.col(f"peer_{s}")) * (F.col(s) - F.col(f"peer_{s}")) for s in shares])
    nearest = Window.partitionBy("areacode").orderBy("apart", "peer")
    found = pairs.where("areacode != peer").select("areacode", "peer", apart.alias("apart"))
    return found.withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= peers).select("areacode", "peer")


def peer_rates(days: DataFrame, peers: DataFrame) -> DataFrame:
    """Each authority's deaths and its peers' deaths per head, for every day on which it and at least one peer report.

    ``peers`` has the columns ``_of``, ``peer`` and the peer's ``population``, and each authority as a peer of itself. Every
    day's count is needed once for each authority whose peer it is. Whole days are dealt over a fixed number of tasks, so that
    these copies are summed up where they are made, some days at a time.
    """
    dealt = days.where(F.col("date").isNotNull()).repartition(DAY_PARTS, "date")
    copies = dealt.join(bounded_broadcast(peers, AUTHORITY_LIST_ROWS), F.col("areacode") == F.col("peer"))
    own = F.col("_of") == F.col("peer")
    rate = F.sum(F.when(~own, F.col("deaths"))) / F.sum(F.when(~own, F.col("population")))
    sums = copies.groupBy("_of", "date").agg(F.max(F.when(own, F.col("deaths"))).alias("deaths"), rate.alias("rate"))
    return sums.dropna(subset=["deaths", "rate"]).withColumnRenamed("_of", "areacode")


def authority_deaths_vs_peers(deaths: DataFrame, ethnicity_feed: DataFrame) -> DataFrame:
    """Each authority's deaths and those expected if it had its peers' deaths per head, over the same days.

    Only days on which the authority and at least one peer report count. Authorities without a population, a full profile or
    any reported day take no part, neither as peers.
    """
    days = day_counts(deaths, "newdeathsbydeathdate", "deaths")
    people = area_population(ethnicity_feed, AUTHORITY_LEVEL)
    reporting = deaths.select(F.trim("areacode").alias("areacode")).distinct()
    profiles = cut_lineage(ethnic_profiles(ethnicity_feed).join(people, "areacode").join(reporting, "areacode", "left_semi"))
    people = profiles.select("areacode", "population")
    peers = nearest_peers(profiles.drop("population")).withColumnRenamed("areacode", "_of")
    own = people.select(F.col("areacode").alias("_of"), F.col("areacode").alias("peer"))
    peers = cut_lineage(peers.unionByName(own).join(people.withColumnRenamed("areacode", "peer"), "peer"))
    totals = peer_rates(days, peers).groupBy("areacode").agg(
        F.count("*").alias("days"), F.sum("deaths").alias("deaths"), F.sum("rate").alias("rate")
    )
    compared = totals.join(people, "areacode").withColumn("expected_deaths", F.col("population") * F.col("rate"))
    ratio = F.when(F.col("expected_deaths") != 0, F.col("deaths") / F.col("expected_deaths"))
    return compared.select("areacode", "days", "deaths", "expected_deaths", ratio.alias("ratio"))


# --- reference SQL (DuckDB): compares all pairs --------------------------------------------------------------------

_GROUPS = ", ".join(f"'{g}'" for g in MAJOR_GROUPS)

AUTHORITY_DEATHS_VS_PEERS_SQL = with_ctes(
    {
        "days": "SELECT trim(areacode) AS areacode, date, coalesce(max(newdeathsbydeathdate), 0) AS deaths FROM deaths_utla_feed GROUP BY 1, 2",
        "people": f"""
SELECT trim(geography_code) AS areacode, max({{'t': trim(time), 'v': CAST(value AS DOUBLE)}}).v AS population FROM ethnicity_feed
WHERE trim(measure) = 'Number of people in this ethnic group' AND trim(ethnicity_type) = '{MAJOR_GROUP_TYPE}' AND trim(ethnicity) = 'All'
  AND trim(geography_type) = '{AUTHORITY_LEVEL}' AND isfinite(value) AND value > 0 GROUP BY 1
""",
        "figures": f"""
SELECT trim(geography_code) AS areacode, trim(ethnicity) AS ethnicity, trim(time) AS time, TRY_CAST(value AS DECIMAL(5,2)) AS share
FROM ethnicity_feed WHERE trim(measure) = '{LOCAL_SHARE_MEASURE}' AND trim(ethnicity_type) = '{MAJOR_GROUP_TYPE}'
  AND trim(ethnicity) IN ({_GROUPS}) AND trim(geography_type) = '{AUTHORITY_LEVEL}' AND NOT isnan(value)
""",
        "shares": "SELECT areacode, ethnicity, max({'t': time, 's': share}).s AS share FROM figures WHERE share IS NOT NULL GROUP BY 1, 2",
        "members": f"""
SELECT areacode, population FROM people WHERE areacode IN (SELECT areacode FROM days)
  AND areacode IN (SELECT areacode FROM shares GROUP BY 1 HAVING count(*) = {len(MAJOR_GROUPS)})
""",
        "pairs": """
SELECT a.areacode, b.areacode AS peer, sum((a.share - b.share) * (a.share - b.share)) AS apart
FROM shares a JOIN shares b ON a.ethnicity = b.ethnicity AND a.areacode <> b.areacode
WHERE a.areacode IN (SELECT areacode FROM members) AND b.areacode IN (SELECT areacode FROM members) GROUP BY 1, 2
""",
        "peers": f"SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY areacode ORDER BY apart, peer) <= {PEERS}",
        "rates": """
SELECT peers.areacode, date, sum(deaths) / sum(population) AS rate
FROM peers JOIN members ON members.areacode = peer JOIN days ON days.areacode = peer GROUP BY 1, 2
""",
        "totals": """
SELECT areacode, count(*) AS days, CAST(sum(deaths) AS BIGINT) AS deaths, any_value(population) * sum(rate) AS expected_deaths
FROM days JOIN rates USING (areacode, date) JOIN members USING (areacode) GROUP BY 1
""",
    },
    "SELECT *, CASE WHEN expected_deaths <> 0 THEN deaths / expected_deaths END AS ratio FROM totals",
)
