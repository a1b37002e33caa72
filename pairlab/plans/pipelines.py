"""Feature pipelines of the three tasks, fitted once on training rows only.

Each builder returns an unfitted ``Pipeline`` ending in a ``VectorAssembler``
(and, for duplicates and three-way inference, a ``StandardScaler``).  Fit it
on the training rows and apply the same fitted model to every other split,
so IDF weights, vocabularies and word vectors never shift with the rows being
scored.  ``feature_names`` reads the fitted model and names every position of
the assembled vector.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, StandardScaler, VectorAssembler, Word2Vec

from pairlab.plans.stages import PairTextFeatures, TermVocabulary
from pairlab.plans.views import DUPLICATE_SCALAR_COLUMNS, NLI2_SCALAR_COLUMNS, NLI3_SCALAR_COLUMNS

# Least tasks that train word vectors.  Each takes its share of the rows and their vectors are averaged.
WORD_TASKS = 4


def duplicate_features(buckets: int = 1000, center: bool = False, text_a: str = "question1",
                       text_b: str = "question2") -> Pipeline:
    """Hashed IDF-weighted unigrams and bigrams per side plus four scalars: 4 x buckets + 4 wide.

    ``center=True`` also subtracts the mean, which makes every vector dense
    (about 32 KB a row at 4,004 features); scaling alone keeps them sparse.
    """
    stages = [PairTextFeatures(recipe="duplicate", textA=text_a, textB=text_b)]
    vectors = []
    for side in ("a", "b"):
        stages += [HashingTF(inputCol=f"filtered_{side}", outputCol=f"tf_{side}", numFeatures=buckets),
                   IDF(inputCol=f"tf_{side}", outputCol=f"tfidf_{side}")]
    for side in ("a", "b"):
        stages += [HashingTF(inputCol=f"bigrams_{side}", outputCol=f"tf2_{side}", numFeatures=buckets),
                   IDF(inputCol=f"tf2_{side}", outputCol=f"tfidf2_{side}")]
    vectors = ["tfidf_a", "tfidf_b", "tfidf2_a", "tfidf2_b"]
    stages += [VectorAssembler(inputCols=[*vectors, *DUPLICATE_SCALAR_COLUMNS], outputCol="assembled"),
               StandardScaler(inputCol="assembled", outputCol="features", withMean=center, withStd=True)]
    return Pipeline(stages=stages)


def nli3_features(seed: int = 42, buckets: int = 200, unigrams: int = 300, bigrams: int = 200, dim: int = 50,
                  text_a: str = "sentence1", text_b: str = "sentence2", word_partitions: int = WORD_TASKS) -> Pipeline:
    """TF-IDF, vocabulary counts, bigram counts and word vectors per side plus seven scalars.

    ``word_partitions`` tasks train the word vectors; with more than one, runs differ slightly.
    """
    stages = [PairTextFeatures(recipe="nli3", textA=text_a, textB=text_b)]
    for side in ("a", "b"):
        stages += [
            HashingTF(inputCol=f"filtered_{side}", outputCol=f"tf_{side}", numFeatures=buckets),
            IDF(inputCol=f"tf_{side}", outputCol=f"tfidf_{side}", minDocFreq=2),
            TermVocabulary(inputCol=f"filtered_{side}", outputCol=f"cv_{side}", vocabSize=unigrams, minDF=2),
            TermVocabulary(inputCol=f"bigrams_{side}", outputCol=f"cv2_{side}", vocabSize=bigrams, minDF=2),
            Word2Vec(inputCol=f"filtered_{side}", outputCol=f"w2v_{side}", vectorSize=dim, minCount=2, seed=seed,
                     numPartitions=word_partitions),
        ]
    vectors = ["tfidf_a", "tfidf_b", "cv_a", "cv_b", "cv2_a", "cv2_b", "w2v_a", "w2v_b"]
    stages += [VectorAssembler(inputCols=[*vectors, *NLI3_SCALAR_COLUMNS], outputCol="assembled"),
               StandardScaler(inputCol="assembled", outputCol="features", withMean=False, withStd=True)]
    return Pipeline(stages=stages)


def nli2_features(seed: int = 42, vocabulary: int = 262144, dim: int = 100, text_a: str = "sentence1",
                  text_b: str = "sentence2", word_partitions: int = WORD_TASKS) -> Pipeline:
    """IDF-weighted counts and word vectors of three views (combined, A, B) plus seven scalars.

    Rows with an invalid scalar are skipped by the assembler.  ``word_partitions`` tasks train
    the word vectors; with more than one, runs differ slightly.
    """
    stages = [PairTextFeatures(recipe="nli2", textA=text_a, textB=text_b)]
    for view in ("ab", "a", "b"):
        stages += [TermVocabulary(inputCol=f"filtered_{view}", outputCol=f"cv_{view}", vocabSize=vocabulary, minDF=2),
                   IDF(inputCol=f"cv_{view}", outputCol=f"tfidf_{view}")]
    for view in ("ab", "a", "b"):
        stages.append(Word2Vec(inputCol=f"filtered_{view}", outputCol=f"w2v_{view}", vectorSize=dim, minCount=2,
                               seed=seed, numPartitions=word_partitions))
    vectors = ["tfidf_ab", "tfidf_a", "tfidf_b", "w2v_ab", "w2v_a", "w2v_b"]
    stages.append(VectorAssembler(inputCols=[*vectors, *NLI2_SCALAR_COLUMNS], outputCol="features",
                                  handleInvalid="skip"))
    return Pipeline(stages=stages)


VIEW_NAMES = {"a": "sentence1", "b": "sentence2", "ab": "combined"}


def feature_names(model: PipelineModel) -> list[str]:
    """A readable name for every position of the assembled vector.

    Term counts are named by view and term, hashed buckets by view and
    bucket, word vectors by view and dimension, scalars by their column.
    """
    from pyspark.ml.feature import CountVectorizerModel, HashingTF, VectorAssembler, Word2VecModel

    sizes: dict[str, list[str]] = {}
    for st in model.stages:
        if isinstance(st, CountVectorizerModel):
            out, src = st.getOutputCol(), st.getInputCol()
            kind = "bigram" if src.startswith("bigrams") else "term"
            view = VIEW_NAMES.get(src.rsplit("_", 1)[-1], src)
            sizes[out] = [f"{view}:{kind}={t}" for t in st.vocabulary]
        elif isinstance(st, HashingTF):
            out, src = st.getOutputCol(), st.getInputCol()
            kind = "bigram_bucket" if src.startswith("bigrams") else "bucket"
            view = VIEW_NAMES.get(src.rsplit("_", 1)[-1], src)
            sizes[out] = [f"{view}:{kind}={i}" for i in range(st.getNumFeatures())]
        elif isinstance(st, Word2VecModel):
            out, src = st.getOutputCol(), st.getInputCol()
            view = VIEW_NAMES.get(src.rsplit("_", 1)[-1], src)
            sizes[out] = [f"{view}:w2v_{d}" for d in range(st.getVectorSize())]
        elif hasattr(st, "getInputCol") and hasattr(st, "getOutputCol") and type(st).__name__ == "IDFModel":
            sizes[st.getOutputCol()] = [f"tfidf:{n}" for n in sizes.get(st.getInputCol(), [])]
    names: list[str] = []
    for st in model.stages:
        if isinstance(st, VectorAssembler):
            for c in st.getInputCols():
                names += sizes.get(c, [c])
    return names
