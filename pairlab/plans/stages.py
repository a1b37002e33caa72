"""Spark ML stages of the pair pipelines.

* :class:`PairTextFeatures` adds the cleaned text, tokens and pair scalars of
  one task as native column expressions.  It is a saveable Transformer
  (``DefaultParamsWritable``), so a fitted pipeline that contains it can be
  written and loaded back.
* :class:`TermVocabulary` fits a vocabulary that does not depend on
  partitioning (total count descending, ties by term) and returns Spark's own
  ``CountVectorizerModel`` built from it.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from pairlab.functions import text as tx
from pairlab.operators.vocabulary import fit_vocabulary
from pairlab.plans.views import duplicate_scalars, letters_view, nli2_scalars, nli3_scalars, punctuation_view

RECIPES = ("duplicate", "nli3", "nli2")


class PairTextFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Cleaned views, tokens and scalar pair features of one task.

    ``recipe`` is ``duplicate`` (letters path, ``empty_question``),
    ``nli3`` (letters path, ``empty_sentence``) or ``nli2`` (punctuation path
    with the combined view).  ``textA``/``textB`` name the raw text columns.
    """

    recipe = Param(Params._dummy(), "recipe", "duplicate, nli3 or nli2", typeConverter=TypeConverters.toString)
    textA = Param(Params._dummy(), "textA", "first raw text column", typeConverter=TypeConverters.toString)
    textB = Param(Params._dummy(), "textB", "second raw text column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, recipe: str = "duplicate", textA: str = "question1", textB: str = "question2"):
        super().__init__()
        self._setDefault(recipe="duplicate", textA="question1", textB="question2")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        recipe = self.getOrDefault(self.recipe)
        a, b = self.getOrDefault(self.textA), self.getOrDefault(self.textB)
        if recipe == "duplicate":
            out = letters_view(dataset, a, b, tx.EMPTY_QUESTION, stopwords=True)
            out = duplicate_scalars(out)
        elif recipe == "nli3":
            out = nli3_scalars(letters_view(dataset, a, b, tx.EMPTY_SENTENCE, stopwords=True))
        elif recipe == "nli2":
            return nli2_scalars(punctuation_view(dataset, a, b, combined=True))
        else:
            raise ValueError(f"unknown recipe {recipe!r}; expected one of {RECIPES}")
        return out.withColumns({"bigrams_a": tx.ngrams("filtered_a", 2), "bigrams_b": tx.ngrams("filtered_b", 2)})


class TermVocabulary(Estimator, HasInputCol, HasOutputCol):
    """Count vectoriser with a partitioning-independent vocabulary.

    Keeps terms found in at least ``minDF`` rows, then the ``vocabSize``
    most frequent by total count, ties broken by term.  Fitting returns a
    ``CountVectorizerModel``; an empty vocabulary raises a clear error.
    """

    vocabSize = Param(Params._dummy(), "vocabSize", "largest vocabulary", typeConverter=TypeConverters.toInt)
    minDF = Param(Params._dummy(), "minDF", "least rows a term must occur in", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol: str | None = None, outputCol: str | None = None, vocabSize: int = 262144,
                 minDF: int = 2):
        super().__init__()
        self._setDefault(vocabSize=262144, minDF=2)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> CountVectorizerModel:
        col = self.getInputCol()
        vocab = fit_vocabulary(dataset.select(col), col, size=self.getOrDefault(self.vocabSize),
                               min_df=self.getOrDefault(self.minDF))
        terms = [r["term"] for r in vocab.orderBy("idx").collect()]
        if not terms:
            raise ValueError(f"no term of {col!r} occurs in {self.getOrDefault(self.minDF)} or more rows")
        return CountVectorizerModel.from_vocabulary(terms, inputCol=col, outputCol=self.getOutputCol())
