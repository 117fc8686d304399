"""Jobs that cluster submissions and write the result to a table or to cluster files."""

from pyspark.sql import DataFrame

from hintlens.operators import answers
from hintlens.operators.archive import cluster_inventory
from hintlens.schema import PROBLEM_KEY
from hintlens.sources import cluster_files
from hintlens.sources.stored import PartitionedTable
from hintlens.sources.uploads import list_folder


def store_clusters(submissions: DataFrame, folder: str) -> DataFrame:
    """Cluster the submissions of complete problems into ``answer_clusters`` and return the table.

    The table is partitioned by week and problem. Only partitions present in ``submissions``
    are overwritten.
    """
    members = answers.cluster_answers(submissions)
    table = PartitionedTable(
        members.sparkSession, folder, "answer_clusters", members.schema, PROBLEM_KEY
    )
    table.overwrite(members)
    return table.read()


def export_clusters(submissions: DataFrame, folder: str) -> DataFrame:
    """Write clusters to ``cluster_files``, read them back and return their inventory."""
    output_dir = f"{folder}/cluster_files"
    cluster_files.write_cluster_files(
        answers.compute_submission_signatures(submissions), output_dir
    )
    exported_files = cluster_files.assign_cluster_file_ids(
        list_folder(submissions.sparkSession, output_dir)
    )
    return cluster_inventory(cluster_files.read_answer_clusters(exported_files))
