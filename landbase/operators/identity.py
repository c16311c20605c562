"""Entity resolution for farms: clustering by shared identifiers and fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, substr, when

from landbase.functions.columns import named
from landbase.functions.text import normalize_name, parse_tax_number
from landbase.operators.components import connected_components
from landbase.operators.similar_text import join_within_two_edits
from landbase.operators.skew import lookup_join, salted_join
from landbase.workspace import materialize, materialize_all

_CODE, _NUMBER = "c", "n"


def build_identity_clusters(plots: DataFrame, links: DataFrame) -> DataFrame:
    """Cluster farm codes that are transitively connected by user-entered tax numbers or confirmed links."""
    tax_edges = plots.select("farm_code", *named(number=parse_tax_number("tax_ref")))
    link_edges = links.select("farm_code", when(col("same_farm"), col("holding_id")))
    edges = tax_edges.union(link_edges).where("farm_code IS NOT NULL").distinct()

    # A bipartite graph of codes and tax numbers avoids generating every pair of codes that share a number.
    code_node = concat(lit(_CODE), "farm_code")
    number_node = concat(lit(_NUMBER), col("number").cast("string"))
    nodes = connected_components(
        edges.select(*named(a=code_node, b=coalesce(number_node, code_node)))
    )
    is_code = col("node").startswith(_CODE)
    value = substr("node", lit(2))
    members = materialize(
        nodes.select(
            "component",
            *named(
                farm_code=when(is_code, value),
                number=when(~is_code, value).cast("long"),
            ),
        )
    )
    clusters = members.groupBy("component").agg(
        *named(
            cluster_code="min(farm_code)",
            n_codes="count(farm_code)",
            n_tax_numbers="count(number)",
            min_tax_number="min(number)",
        )
    )
    farm_codes = members.where("farm_code IS NOT NULL").select("farm_code", "component")
    return lookup_join(farm_codes, clusters, ["component"]).drop("component")


def match_farmer_names(plots: DataFrame, records: DataFrame) -> DataFrame:
    """Match farms to holdings whose names are within edit distance 2, ignoring case and accents."""
    farms, holdings = materialize_all(
        _get_normalized_names(plots, "farm_code", "left"),
        _get_normalized_names(records, "holding_id", "right"),
    )
    name_matches = join_within_two_edits(
        farms.where("left != ''"), holdings.where("right != ''")
    )
    farm_matches = materialize(lookup_join(farms, name_matches, ["left"], "inner"))
    pairs = salted_join(farm_matches, holdings, "right").groupBy(
        "farm_code", "holding_id"
    )
    return pairs.agg(F.min("edit_distance").alias("edit_distance"))


def _get_normalized_names(
    df: DataFrame, id_column: str, output_column: str
) -> DataFrame:
    raw_names = df.select(id_column, "holding_name").dropna().distinct()
    return raw_names.selectExpr(
        id_column, f"{normalize_name('holding_name')} AS `{output_column}`"
    ).distinct()
