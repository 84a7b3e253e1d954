"""Text annotation as Spark ML stages, to be chosen, fitted, saved and loaded.

Each stage is an estimator whose fitted model is a table.  The model adds one array
column to any DataFrame with a text column and leaves all others as they are, so
stages can be put into a ``Pipeline`` in any choice::

    model = annotation_pipeline(spark, "/data/tables", ["sentiment", "entities"]).fit(docs)
    model.write().overwrite().save("/models/blurbs")
    PipelineModel.load("/models/blurbs").transform(texts)

Equal texts are annotated once.  Null and blank texts get ``['na']`` as their
sentiment and an empty array from the other stages.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgrid.operators.materialize import materialize
from quillgrid.plans import text as X
from quillgrid.session import scratch_path
from quillgrid.sources.tables import read_table

_KEY, _VALUE = "_qg_text_key", "_qg_annotation"


class _TableWriter(MLWriter):
    def __init__(self, model: TableModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.table.write.parquet(f"{path}/table")


class _TableReader(MLReader):
    def __init__(self, kind: type[TableModel]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> TableModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = self.kind(self.sparkSession.read.parquet(f"{path}/table"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class TableModel(Model, HasInputCol, HasOutputCol, MLReadable, MLWritable):
    """A fitted stage: ``table`` holds what it has learned."""

    #: What a text without any annotation gets.
    nothing: tuple[str, ...] = ()

    def __init__(self, table: DataFrame):
        super().__init__()
        self.table = table

    def write(self) -> MLWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TableReader(cls)

    def annotations(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and the array ``_qg_annotation`` for those of ``docs(doc_id, text)`` that have any."""
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        source, target = self.getInputCol(), self.getOutputCol()
        if target in dataset.columns:
            raise ValueError(f"there is a column {target} already")
        keyed = dataset.withColumn(_KEY, F.sha2(F.col(source), 256))
        docs = keyed.where(F.col(source).isNotNull()).groupBy(F.col(_KEY).alias("doc_id")).agg(F.first(source).alias("text"))
        found = self.annotations(docs).select(F.col("doc_id").alias(_KEY), _VALUE)
        nothing = F.array(*map(F.lit, self.nothing)).cast("array<string>")
        joined = keyed.join(found, _KEY, "left").withColumn(target, F.coalesce(_VALUE, nothing))
        return joined.select(*dataset.columns, target)


class SentimentModel(TableModel):
    """The sentiment of each text by feature weights: an array with one label."""

    nothing = ("na",)

    def annotations(self, docs: DataFrame) -> DataFrame:
        scored = X.score_features(X.document_features(X.tokenize(docs)), self.table, ["doc_id"])
        return scored.select("doc_id", F.array("sentiment").alias(_VALUE))


class EntityModel(TableModel):
    """Names from a gazetteer in text order, repeats kept."""

    def annotations(self, docs: DataFrame) -> DataFrame:
        tagged = X.tag_entities(X.sentence_tokens(X.split_sentences(docs)), self.table)
        return X.ordered_list(X.chunk_entities(tagged), ["sent_idx", "start_tok"], "entity", _VALUE)


class PartOfSpeechModel(TableModel):
    """The part of speech of each token in text order."""

    def annotations(self, docs: DataFrame) -> DataFrame:
        tagged = X.tag_pos(X.sentence_tokens(X.split_sentences(docs)), self.table)
        return X.ordered_list(tagged, ["sent_idx", "tok_idx"], "pos", _VALUE)


class _Annotator(Estimator, HasInputCol, HasOutputCol):
    """An estimator that learns from ``examples`` besides the texts it is fitted on."""

    model: type[TableModel]
    output: str

    @keyword_only
    def __init__(self, *, examples: DataFrame, inputCol: str = "text", outputCol: str | None = None):
        super().__init__()
        self.examples = examples
        self._set(inputCol=inputCol, outputCol=outputCol or self.output)

    def learn(self, dataset: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _fit(self, dataset: DataFrame) -> TableModel:
        return self._copyValues(self.model(materialize(self.learn(dataset), self.output)))


class SentimentAnnotator(_Annotator):
    """Learns feature weights from labelled texts: ``examples(review_id, label)`` name rows by their ``doc_id``."""

    model, output = SentimentModel, "sentiment_result"

    def learn(self, dataset: DataFrame) -> DataFrame:
        docs = dataset.select("doc_id", F.col(self.getInputCol()).alias("text"))
        labelled = docs.join(self.examples.select(F.col("review_id").alias("doc_id")), "doc_id", "left_semi")
        return X.fit_sentiment(X.document_features(X.tokenize(labelled)), self.examples)


class EntityAnnotator(_Annotator):
    """Takes the names to find from ``examples(phrase, entity_type)``."""

    model, output = EntityModel, "entities_result"

    def learn(self, dataset: DataFrame) -> DataFrame:
        return self.examples.select("phrase", "entity_type").distinct()


class PartOfSpeechAnnotator(_Annotator):
    """Learns lookups from the tagged sentences ``examples(sentence_id, tok_idx, token, pos)``."""

    model, output = PartOfSpeechModel, "pos_result"

    def learn(self, dataset: DataFrame) -> DataFrame:
        return X.fit_pos(self.examples)


#: Stages by name, in the order in which they run, with the table each learns from.
STAGES = {
    "sentiment": (SentimentAnnotator, "sentiment_labels"),
    "entities": (EntityAnnotator, "entity_gazetteer"),
    "part_of_speech": (PartOfSpeechAnnotator, "pos_training"),
}


def annotation_pipeline(spark: SparkSession, input_dir: str, stages: Iterable[str]) -> Pipeline:
    """A pipeline of the named ``stages``, each with its examples from the tables in ``input_dir``."""
    chosen = set(stages)
    unknown = chosen - set(STAGES)
    if unknown:
        raise ValueError(f"unknown stages {sorted(unknown)}; there are {list(STAGES)}")
    return Pipeline(stages=[
        annotator(examples=read_table(spark, input_dir, table)) for name, (annotator, table) in STAGES.items() if name in chosen
    ])


def store_annotation_model(spark: SparkSession, input_dir: str, path: str, stages: Iterable[str]) -> PipelineModel:
    """Fit the named stages on the current reviews and save them as one model under ``path``."""
    docs = X.text_documents(read_table(spark, input_dir, "book_reviews"))
    model = annotation_pipeline(spark, input_dir, stages).fit(docs)
    model.save(path)
    return model


def annotate_blurbs(books: DataFrame, model: PipelineModel) -> DataFrame:
    """``title, description`` of each catalogue row with the columns that the model's stages add."""
    annotated = model.transform(books.select("title", "description", F.col("description").alias("text")))
    return annotated.drop("text")


def blurb_annotation_job(spark: SparkSession, input_dir: str, model_path: str, output_path: str,
                         stages: Iterable[str] = ("sentiment", "entities")) -> DataFrame:
    """Fit annotation stages on the reviews, save them, and annotate the catalogue's blurbs with the saved model."""
    store_annotation_model(spark, input_dir, model_path, stages)
    annotated = annotate_blurbs(read_table(spark, input_dir, "book_details"), PipelineModel.load(model_path))
    annotated.write.parquet(output_path)
    return spark.read.parquet(output_path)


def blurb_annotation_job_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = scratch_path(spark, "blurb_annotation")
    return blurb_annotation_job(spark, base_dir, f"{folder}/model", f"{folder}/blurbs")
