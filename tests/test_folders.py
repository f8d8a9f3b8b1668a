"""Folders that extraction scans under an archive root."""

from deskstat.operators.folders import archive_roots, expand_folders


def test_exclusion_prunes_subtrees_and_falls_back_to_the_root(spark):
    names = {1: (None, "desk"), 2: (1, "Inbox"), 3: (2, "* Archive 2024"), 4: (3, "Prices"), 5: (4, "Old"),
             6: (3, "Old"), 7: (6, "Prices"), 8: (2, "* Archive 2023")}
    folders = spark.createDataFrame([(i, parent, name, name) for i, (parent, name) in names.items()],
                                    "folder_id long, parent_id long, name string, path string")
    roots = archive_roots(folders)

    def scanned(*exclude):
        return sorted((r.root_id, r.folder_id, r.depth) for r in expand_folders(spark, folders, roots, exclude).collect())

    assert scanned() == [(3, 4, 1), (3, 5, 2), (3, 6, 1), (3, 7, 2), (8, 8, 0)]
    assert scanned("Old") == [(3, 4, 1), (8, 8, 0)]
    assert scanned("old ") == scanned()
    assert scanned("Old", "Prices") == [(3, 3, 0), (8, 8, 0)]
