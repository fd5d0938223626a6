"""Geospatial analytics: competitors, duplicate listings and commercial districts.

Listings with the same coordinates and labels, such as those that default to a city centre, are first aggregated into
one weighted site. Spatial operations run on sites, and the results are joined back to the listings.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import category_list, plain_name
from feedwright.functions.values import has_valid_coordinates
from feedwright.operators.components import connected_components
from feedwright.operators.current import deduplicate
from feedwright.operators.lookup import lookup_join
from feedwright.operators.proximity import MAX_POINTS_PER_BLOCK, compute_neighbourhoods
from feedwright.operators.stack import union_by_name
from feedwright.scratch import snapshot

_SITE_KEY = ["latitude", "longitude", "labels"]
_COMMON_CATEGORIES = 50


@dataclass(frozen=True)
class _Sites:
    """Listings with valid coordinates, and their sites. A site's ID is its smallest business ID."""

    listings: DataFrame
    sites: DataFrame

    @classmethod
    def of(cls, businesses: DataFrame, labels: Column) -> "_Sites":
        listings = deduplicate(
            businesses.where(has_valid_coordinates()),
            "business_id",
            "latitude",
            "longitude",
            labels.alias("labels"),
        )
        sites = listings.groupBy(*_SITE_KEY).agg(
            F.expr("min(business_id) AS site"), F.expr("count(*) AS weight")
        )
        return cls(listings, snapshot(sites))

    def hand_back(self, site_results: DataFrame) -> DataFrame:
        """Join `site_results` back to the listings, with nulls where a site has no result."""
        return lookup_join(
            self.listings,
            self.sites.join(site_results, "site", "left"),
            _SITE_KEY,
            by=["business_id"],
        )


def _common_categories(sites: DataFrame) -> list[str]:
    category_counts = (
        sites.selectExpr("explode(labels) AS category").groupBy("category").count()
    )
    return [
        row.category
        for row in category_counts.orderBy(F.desc("count"), "category").take(
            _COMMON_CATEGORIES
        )
    ]


def count_competitors(businesses: DataFrame, radius_m: float = 500) -> DataFrame:
    """For each geolocated business, count others within `radius_m` that share a category, with the nearest's distance."""
    places = _Sites.of(businesses, F.array_sort(category_list()))
    competitor_stats = (
        compute_neighbourhoods(
            places.sites,
            radius_m,
            with_nearest=True,
            common_labels=_common_categories(places.sites),
        )
        .groupBy("site")
        .agg(
            F.expr("sum(weight) - 1 AS competitors"),
            F.expr("min(distance_m) FILTER (WHERE other != site) AS nearest_site_m"),
        )
    )
    return places.hand_back(competitor_stats).selectExpr(
        "business_id",
        "coalesce(competitors, 0) AS competitors",
        "if(weight > 1 AND competitors > 0, 0, nearest_site_m) AS nearest_m",
    )


def find_duplicate_groups(businesses: DataFrame, radius_m: float = 100) -> DataFrame:
    """Assign `group_id` and `group_size` by transitively linking same-name businesses at most `radius_m` apart."""
    can_link = F.coalesce(
        has_valid_coordinates() & (plain_name("name") != ""), F.lit(False)
    )
    places = _Sites.of(businesses.where(can_link), F.array(plain_name("name")))
    edges = compute_neighbourhoods(places.sites, radius_m).selectExpr(
        "site AS node", "other"
    )
    members = snapshot(
        places.sites.join(
            connected_components(edges), F.expr("site = node"), "left"
        ).selectExpr("site", "weight", "coalesce(component, site) AS group_id")
    )
    group_sizes = members.groupBy("group_id").agg(F.expr("sum(weight) AS group_size"))
    grouped_listings = places.hand_back(
        lookup_join(members.drop("weight"), group_sizes, ["group_id"], by=["site"])
    )
    unlinkable = deduplicate(businesses.where(~can_link), "business_id")
    singletons = unlinkable.selectExpr(
        "business_id", "business_id AS group_id", "1L AS group_size"
    )
    return union_by_name([grouped_listings.select(*singletons.columns), singletons])


def cluster_districts(
    businesses: DataFrame, radius_m: float = 150, min_neighbours: int = 4
) -> DataFrame:
    """Cluster businesses with DBSCAN, returning each one's `neighbours`, `role` and `district_id`.

    A "core" business has at least `min_neighbours` within `radius_m`, itself included, and neighbouring cores form
    a district. A "border" business joins the adjacent district with the lowest ID. The rest are noise ("alone").
    """
    places = _Sites.of(businesses, F.array(F.lit("")))
    # With this threshold, a multi-site block is all core and in one district, so its lowest site ID can represent it.
    neighbour_pairs = snapshot(
        compute_neighbourhoods(
            places.sites, radius_m, crowd=max(MAX_POINTS_PER_BLOCK, min_neighbours)
        ).drop("distance_m")
    )
    neighbour_counts = snapshot(
        neighbour_pairs.groupBy("site").agg(F.expr("sum(weight) AS neighbours"))
    )
    core_sites = neighbour_counts.where(f"neighbours >= {min_neighbours}").select(
        "site"
    )

    edges_to_cores = neighbour_pairs.join(
        core_sites.selectExpr("site AS other"), "other", "left_semi"
    )
    components = connected_components(
        edges_to_cores.join(core_sites, "site", "left_semi").selectExpr(
            "site AS node", "other"
        )
    )
    site_districts = (
        lookup_join(
            edges_to_cores,
            components.withColumnRenamed("node", "other"),
            ["other"],
            by=["site"],
        )
        .groupBy("site")
        .agg(F.expr("min(coalesce(component, other)) AS district_id"))
    )
    return places.hand_back(
        neighbour_counts.join(site_districts, "site", "left")
    ).selectExpr(
        "business_id",
        "neighbours",
        f"if(neighbours >= {min_neighbours}, 'core', if(district_id IS NULL, 'alone', 'border')) AS role",
        "district_id",
    )
