"""Saving Spark ML stages that hold more than parameters."""

from __future__ import annotations

from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter


class StoresRows(MLWritable, MLReadable):
    """A stage that keeps its state as rows of a small table beside its parameters.

    It offers ``stored_rows()``, which gives rows and their schema, and ``restore(rows)``,
    and can be made without arguments.
    """

    def write(self) -> MLWriter:
        return _RowsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _RowsReader(cls)


class _RowsWriter(MLWriter):
    def __init__(self, stage: StoresRows):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession.sparkContext)
        self.sparkSession.createDataFrame(*self.stage.stored_rows()).coalesce(1).write.parquet(f"{path}/data")


class _RowsReader(MLReader):
    def __init__(self, kind: type):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> StoresRows:
        stage = self.kind()
        DefaultParamsReader.getAndSetParams(stage, DefaultParamsReader.loadMetadata(path, self.sparkSession.sparkContext))
        stage.restore(self.sparkSession.read.parquet(f"{path}/data").collect())
        return stage
