"""Access to a corpus's tables and to models trained on it with one fold of the documents held out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmentry.llm.language import LanguageIdentifier, fit_language_identifier
from segmentry.llm.memory import limit_arrow_batch_size
from segmentry.llm.quality import QualityModel, fit_quality_model
from segmentry.llm.toxicity import ToxicityModel, fit_toxicity
from segmentry.llm.training import in_fold

# (held-out fold, number of folds) for each model.
LANGUAGE_FOLD = (2, 4)
TOXICITY_FOLD = (1, 3)
QUALITY_FOLD = (0, 5)


class Corpus:
    """A folder of ``<name>.parquet`` tables. Only the tables that a job reads are required.

    - ``documents``: doc_id, text, lang, source
    - ``labels``: doc_id, quality, toxic, with 0/1 labels for a subset of the documents
    - ``benchmark``: item_id, text
    - ``pages``: page_id, url, html
    - ``embeddings``: vec_id, embedding
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        limit_arrow_batch_size(spark)

    def table(self, name: str) -> DataFrame:
        """Read a table by name, including any extra columns."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def language_identifier(self) -> LanguageIdentifier:
        """Train a language identifier with ``LANGUAGE_FOLD`` held out."""
        return fit_language_identifier(self._outside(LANGUAGE_FOLD))

    def toxicity_model(self) -> ToxicityModel:
        """Train a toxicity model with ``TOXICITY_FOLD`` held out."""
        return fit_toxicity(self._outside(TOXICITY_FOLD), self.table("labels"))

    def quality_model(self) -> QualityModel:
        """Train a quality model with ``QUALITY_FOLD`` held out."""
        return fit_quality_model(self._outside(QUALITY_FOLD), self.table("labels"))

    def _outside(self, fold: tuple[int, int]) -> DataFrame:
        return self.table("documents").filter(~in_fold(*fold))
