"""The mailbox folder tree: archive roots, scanned folders, subtree counts.

The tree is held as an adjacency list and walked by pointer doubling (see
``deskstat.operators.tree``), so the joins grow with the logarithm of its depth
and neither its depth nor its size has a limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskstat.config import DEFAULT_RULES, Rules
from deskstat.functions.text import normalize_path
from deskstat.operators.tree import ancestors, nearest_marked


def _links(folders: DataFrame) -> DataFrame:
    return folders.select(F.col("folder_id").alias("node"), F.col("parent_id").alias("parent"))


def archive_roots(folders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Folders named ``* Archive <year>`` under ``Inbox`` under a mailbox root.

    The archive year is the year in the folder's name, and the mailbox is the
    root folder's name.
    """
    f = folders.alias("f")
    parent = folders.alias("p")
    grand = folders.alias("g")
    year = F.regexp_extract(F.col("f.name"), rules.archive_folder_pattern, 1)
    return (f.where(F.col("f.name").rlike(rules.archive_folder_pattern))
            .join(parent, F.col("f.parent_id") == F.col("p.folder_id"))
            .where(F.col("p.name") == rules.archive_parent_name)
            .join(grand, F.col("p.parent_id") == F.col("g.folder_id"))
            .where(F.col("g.parent_id").isNull())
            .select(F.col("f.folder_id").alias("root_id"),
                    F.col("g.name").alias("mailbox"),
                    year.cast("int").alias("archive_year"),
                    F.col("f.path").alias("root_path")))


def expand_folders(spark: SparkSession, folders: DataFrame, roots: DataFrame,
                   exclude: tuple[str, ...] = ()) -> DataFrame:
    """Folders scanned under each root: all descendants, or the root alone.

    A folder whose name is excluded is skipped with its whole subtree, which
    is the same as dropping it from the tree before walking. Depth counts the
    steps below the root; the fallback root has depth 0. Roots don't lie inside
    one another, as all archive roots are equally deep.
    """
    tree = folders.where(~F.col("name").isin(*exclude)) if exclude else folders
    walk = (nearest_marked(_links(tree), roots.select(F.col("root_id").alias("node")))
            .toDF("folder_id", "root_id", "depth").join(tree.select("folder_id", "path"), "folder_id")
            .select("root_id", "folder_id", "depth", "path"))
    # A root has descendants exactly when it has a child left after pruning,
    # so the fallback is found from the children, without walking again.
    children = tree.select(F.col("parent_id").alias("root_id")).where(F.col("root_id").isNotNull())
    alone = (roots.join(children, "root_id", "left_anti")
             .select("root_id", F.col("root_id").alias("folder_id"),
                     F.lit(0).alias("depth"), F.col("root_path").alias("path")))
    return walk.unionByName(alone)


def scanned_folders(spark: SparkSession, folders: DataFrame,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every scanned folder with its archive (mailbox, year) and written path."""
    roots = archive_roots(folders, rules)
    scanned = expand_folders(spark, folders, roots, rules.excluded_folders)
    return (scanned.join(roots.select("root_id", "mailbox", "archive_year"), "root_id")
            .select("folder_id", "root_id", "mailbox", "archive_year", "depth",
                    normalize_path(F.col("path")).alias("folder_path")))


def folder_ancestors(spark: SparkSession, folders: DataFrame) -> DataFrame:
    """Every (folder, ancestor-or-self) pair of the tree."""
    return ancestors(_links(folders)).select(F.col("node").alias("folder_id"), F.col("ancestor").alias("ancestor_id"))


def folder_item_counts(spark: SparkSession, items: DataFrame, folders: DataFrame) -> DataFrame:
    """Items held directly and in the whole subtree of every folder.

    Items are counted per folder first (copies of an item share its folder,
    so a distinct count per folder counts each item once); only those small
    per-folder counts meet the tree.
    """
    direct = items.groupBy("folder_id").agg(F.count_distinct("message_id").alias("n"))
    pairs = folder_ancestors(spark, folders)
    subtree = (pairs.join(direct, "folder_id")
               .groupBy(F.col("ancestor_id").alias("folder_id"))
               .agg(F.sum("n").alias("subtree_items")))
    return (folders.select("folder_id", "path")
            .join(direct.withColumnRenamed("n", "direct_items"), "folder_id", "left")
            .join(subtree, "folder_id", "left")
            .select("folder_id", "path",
                    F.coalesce("direct_items", F.lit(0)).cast("long").alias("direct_items"),
                    F.coalesce("subtree_items", F.lit(0)).cast("long").alias("subtree_items")))


def exclusion_effect(spark: SparkSession, messages: DataFrame, folders: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """What extraction would lose if one folder name were excluded, for every name.

    Excluding a name drops each archive folder that has it, with its subtree.
    ``messages`` has ``folder_id`` and ``is_final_reply``; they are counted per
    folder first, so only small counts meet the tree.
    """
    archived = (scanned_folders(spark, folders, rules).where(F.col("depth") > 0)
                .select("folder_id", "mailbox", "archive_year"))
    named = (folders.join(archived.select("folder_id"), "folder_id", "left_semi")
             .select(F.col("folder_id").alias("ancestor_id"), "name"))
    lost = (folder_ancestors(spark, folders).join(named, "ancestor_id")
            .select("folder_id", "name").distinct().join(archived, "folder_id"))
    filed = messages.groupBy("folder_id").agg(
        F.count("*").alias("messages"), F.count_if("is_final_reply").alias("final_replies"))
    return (lost.join(filed, "folder_id", "left").groupBy("mailbox", "archive_year", "name").agg(
        F.count("*").alias("folders"),
        F.coalesce(F.sum("messages"), F.lit(0)).alias("messages"),
        F.coalesce(F.sum("final_replies"), F.lit(0)).alias("final_replies")))
