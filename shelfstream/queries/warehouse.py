"""Load inputs for the named queries from a warehouse directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfstream.operators.catalogue import consolidate_holdings, typed_holdings
from shelfstream.scratch import new_scratch_path
from shelfstream.sources import archives
from shelfstream.sources.tables import read_table, get_table_path
from shelfstream.streaming.runner import RunningJob


@dataclass(frozen=True)
class Warehouse:
    """Expose the tables in `folder` as DataFrames, files or streams."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return get_table_path(self.folder, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def books(self) -> DataFrame:
        """Return the catalogue consolidated by ISBN."""
        return consolidate_holdings(self.table("catalogue"))

    def holdings(self) -> DataFrame:
        """Return the typed catalogue used by the reports."""
        return typed_holdings(self.table("catalogue"))

    def scratch(self, label: str = "output") -> str:
        return new_scratch_path(self.spark, label)

    def delivery_folder(self) -> str:
        """Restore the archived delivery as CSV files and return their directory."""
        return self._restored("catalogue_lines", archives.restore_delivery)

    def snapshot_folder(self) -> str:
        """Restore the archived snapshot as JSON files and return their directory."""
        return self._restored("stock_files", archives.restore_snapshot)

    def text_folder(self) -> str:
        """Restore the archived texts as text files and return their directory."""
        return self._restored("text_lines", archives.restore_text)

    def replay(
        self,
        name: str,
        order_col: str,
        start_job: Callable[..., RunningJob],
        *inputs: str
    ) -> DataFrame:
        """Replay an entire table through a streaming job. See `feed`."""
        return self.feed(self.table(name), order_col, start_job, *inputs)

    def feed(
        self,
        df: DataFrame,
        order_col: str,
        start_job: Callable[..., RunningJob],
        *inputs: str
    ) -> DataFrame:
        """Stream `df` through `start_job(spark, input_dir, *inputs, output_dir)` and return the result.

        Rows are split into consecutive batches by `order_col`. The job restarts from its checkpoint for each batch.
        """
        input_dir = self.scratch("inbox")
        output_dir = self.scratch()
        for batch_df in archives.split_by_size(df, order_col):
            archives.append_to_inbox(batch_df, input_dir)
            result = start_job(self.spark, input_dir, *inputs, output_dir).wait()
        return result

    def _restored(self, name: str, restore: Callable[[DataFrame, str], None]) -> str:
        folder = self.scratch(name)
        restore(self.table(name), folder)
        return folder
