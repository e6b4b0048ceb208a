"""A local embedder that approximates a hosted model, trained on the descriptions and embeddings in the store.

A text's embedding is the L2-normalized sum of its word vectors. The word vectors are fitted by ridge
regression using conjugate gradients. They stay in a DataFrame throughout, so the vocabulary is never truncated.

Texts are hash-partitioned into blocks of bounded size, and each word vector is shuffled once per block that uses it.
Joins here must not broadcast: the vocabulary grows with the corpus, and Spark estimates an array at only a few bytes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    size,
    transform,
    xxhash64,
    zip_with,
)

from tablescout.functions.text import null_to_empty, tokens
from tablescout.functions.vectors import dot, fingerprint
from tablescout.operators.joins import null_safe_join, union_all
from tablescout.search.matrices import to_matrix, to_vectors, normalize_rows
from tablescout.session import checkpoint

# Target block size: the number of (text, word) pairs in a block times the vector dimension.
VALUES_PER_BLOCK = 1 << 24

_WORD_SCHEMA = "word string, vector array<double>"
_SAVED_SCHEMA = "model string, dims int, word string, vector array<double>"


class _DocumentTermMatrix:
    """Sparse (COO) document-term matrix for one block: text ``text[i]`` contains ``vocabulary[word[i]]``."""

    def __init__(self, texts: pa.Table):
        word_lists = texts["words"].combine_chunks()
        encoded = word_lists.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.word = encoded.indices.to_numpy().astype(np.int64)
        word_counts = pc.list_value_length(word_lists).to_numpy()
        self.text = np.repeat(np.arange(len(texts)), word_counts)
        self.share = 1 / np.maximum(word_counts, 1)[:, None]

    def per_text(self, vectors: pa.Table, dims: int) -> np.ndarray:
        """Sum the word vectors of each text, looking them up in the (word, vector) rows of ``vectors``."""
        word_matrix = np.zeros((len(self.vocabulary), dims))
        word_matrix[pc.index_in(vectors["word"], self.vocabulary).to_numpy()] = (
            to_matrix(vectors["vector"], dims)
        )
        return _scatter_add(word_matrix, self.word, self.text, len(self.share))

    def per_word(self, text_matrix: np.ndarray) -> pa.Table:
        """Return (word, vector) rows, summing ``text_matrix`` over the texts that contain each word."""
        sums = _scatter_add(text_matrix, self.text, self.word, len(self.vocabulary))
        return pa.table(
            {"word": self.vocabulary, "vector": to_vectors(sums, np.float64)}
        )


def _scatter_add(
    matrix: np.ndarray, sources: np.ndarray, targets: np.ndarray, n_targets: int
) -> np.ndarray:
    return np.array(
        [np.bincount(targets, column[sources], n_targets) for column in matrix.T.copy()]
    ).T


@dataclass(frozen=True)
class _Blocks:
    """Tokenized ``texts`` with ``words`` and ``block`` columns; ``needs`` holds the distinct (block, word) pairs."""

    texts: DataFrame
    needs: DataFrame

    @classmethod
    def of(cls, texts: DataFrame, dims: int) -> "_Blocks":
        """Tokenize the ``text`` column and hash-partition the rows into blocks."""
        texts = checkpoint(
            texts.withColumn("words", array_distinct(tokens(null_to_empty("text"))))
        )
        n_terms = texts.agg(F.sum(size("words"))).first()[0] or 0
        n_blocks = max(
            texts.sparkSession.sparkContext.defaultParallelism,
            math.ceil(n_terms * dims / VALUES_PER_BLOCK),
        )
        texts = texts.withColumn(
            "block", pmod(xxhash64(*texts.drop("words").columns), n_blocks)
        )
        return cls(
            texts,
            checkpoint(
                texts.select("block", explode("words").alias("word")).distinct()
            ),
        )

    def meet(
        self,
        vectors: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block's texts with its word vectors and apply ``func``, skipping blocks with no vectors."""
        block_vectors = null_safe_join(
            self.needs, vectors.hint("merge"), ["word"], "inner"
        )
        # Re-alias the key to avoid an ambiguous column reference, since both sides derive from the same texts.
        block_vectors = block_vectors.select(
            col("block").alias("block"), "word", "vector"
        )
        grouped = (
            self.texts.select("block", "text", "words")
            .groupBy("block")
            .cogroup(block_vectors.groupBy("block"))
        )
        return grouped.applyInArrow(
            lambda texts, vecs: func(texts, vecs) if len(vecs) else pa.table({}), schema
        )


def _sum_by_word(partials: DataFrame, dims: int) -> DataFrame:
    """Sum the vectors in ``partials`` by word, returning one (word, vector) row per word."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sums = None, np.empty((0, dims))
        for batch in batches:
            # Carry over the previous batch's last word, since its rows may span the batch boundary.
            words = (
                batch["word"]
                if words is None
                else pa.concat_arrays([words[-1:], batch["word"]])
            )
            starts = np.flatnonzero(
                np.append(True, pc.not_equal(words[1:], words[:-1]).to_numpy(False))
            )
            sums = np.add.reduceat(
                np.concatenate([sums[-1:], to_matrix(batch["vector"], dims)]), starts
            )
            words = words.take(starts)
            yield pa.record_batch(
                {"word": words[:-1], "vector": to_vectors(sums[:-1], np.float64)}
            )
        if words is not None:
            yield pa.record_batch(
                {"word": words[-1:], "vector": to_vectors(sums[-1:], np.float64)}
            )

    return (
        partials.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(sum_batches, _WORD_SCHEMA)
    )


def _add_scaled(left: str, factor: float, right: str) -> Column:
    return zip_with(left, right, lambda x, y: x + factor * y)


def _solve_ridge(examples: _Blocks, dims: int, ridge: float, passes: int) -> DataFrame:
    """Solve (X'X + ridge) vector = X'Y by Jacobi-preconditioned conjugate gradients, returning (word, vector) rows.

    For each example, the row of X is its L2-normalized binary bag of words and the row of Y is its normalized
    ``embedding``. This variant needs only one multiplication by X'X and one reduction per iteration
    (Chronopoulos and Gear, 1989).
    """

    def precondition(weight: float = 1.0) -> Column:
        return transform(
            "residual", lambda x: weight * x / (col("diagonal") + ridge)
        ).alias("vector")

    def diagonal_and_rhs(texts: pa.Table) -> pa.Table:
        doc_term = _DocumentTermMatrix(texts)
        scaled_targets = np.sqrt(doc_term.share) * normalize_rows(
            to_matrix(texts["embedding"], dims)
        )
        return doc_term.per_word(np.column_stack([doc_term.share, scaled_targets]))

    def apply_gram(texts: pa.Table, vectors: pa.Table) -> pa.Table:
        doc_term = _DocumentTermMatrix(texts)
        return doc_term.per_word(doc_term.share * doc_term.per_text(vectors, dims))

    initial = _sum_by_word(
        examples.texts.groupBy("block").applyInArrow(diagonal_and_rhs, _WORD_SCHEMA),
        dims + 1,
    )
    initial = initial.select(
        "word",
        col("vector")[0].alias("diagonal"),
        F.slice("vector", 2, dims).alias("residual"),
    )
    state = checkpoint(initial).withColumn("effect", array_repeat(lit(0.0), dims))
    # The search direction and solution are weighted sums of the preconditioned residuals, so track only the weights.
    states, direction, weights = [], np.empty(0), np.empty(0)
    prev_error = alpha = None
    for _ in range(passes):
        products = _sum_by_word(
            examples.meet(
                state.select("word", precondition()), apply_gram, _WORD_SCHEMA
            ),
            dims,
        )
        state = state.join(
            products.toDF("word", "product").hint("merge"), "word"
        ).withColumn("guess", precondition())
        state = checkpoint(
            state.withColumn("product", _add_scaled("product", ridge, "guess"))
        )

        error, curvature = state.agg(
            F.sum(dot("residual", "guess")), F.sum(dot("product", "guess"))
        ).first()
        if not error or error < 1e-12:
            break
        beta = error / prev_error if prev_error else 0.0
        prev_error = error
        alpha = error / (curvature - (beta * error / alpha if alpha else 0))
        states.append(state)
        direction = np.append(beta * direction, 1)
        weights = np.append(weights, 0) + alpha * direction
        state = state.withColumn("effect", _add_scaled("product", beta, "effect"))
        state = state.withColumn(
            "residual", _add_scaled("residual", -alpha, "effect")
        ).drop("product", "guess")
    terms = [
        state_df.select("word", precondition(weight))
        for state_df, weight in zip(states, weights.tolist())
    ]
    return checkpoint(
        _sum_by_word(union_all(*terms), dims)
        if terms
        else state.select("word", precondition(0.0))
    )


@dataclass(frozen=True, eq=False)
class WordVectorEmbedder:
    """Embedder backed by the (word, vector) rows in ``vectors``. Fully out-of-vocabulary text gets a zero vector."""

    model: str
    dims: int
    vectors: DataFrame

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        dims: int,
        model: str,
        ridge: float = 0.1,
        passes: int = 5,
    ) -> "WordVectorEmbedder":
        """Fit on (description, embedding) rows, deduplicated so that boilerplate descriptions do not dominate."""
        examples = examples.select(
            col("description").alias("text"),
            "embedding",
            fingerprint().alias("fingerprint"),
        )
        deduplicated = examples.dropDuplicates(["text", "fingerprint"]).drop(
            "fingerprint"
        )
        return cls(
            model,
            dims,
            _solve_ridge(_Blocks.of(deduplicated, dims), dims, ridge, passes),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WordVectorEmbedder":
        """Load an embedder saved as Parquet with one row per vocabulary word."""
        saved = spark.read.schema(_SAVED_SCHEMA).parquet(path)
        if (first_row := saved.first()) is None:
            raise ValueError(f"The embedder at {path} knows no words")
        return cls(first_row.model, first_row.dims, saved.select("word", "vector"))

    def save(self, path: str) -> None:
        """Write the embedder to a new directory as Parquet."""
        self.vectors.withColumns(
            {"model": lit(self.model), "dims": lit(self.dims)}
        ).write.parquet(path)

    def embed(self, df: DataFrame, text_column: str) -> DataFrame:
        """Add an ``embedding`` column and an always-null ``error`` column. Each distinct text is embedded once."""
        dims = self.dims

        def embed_block(texts: pa.Table, word_vectors: pa.Table) -> pa.Table:
            sums = _DocumentTermMatrix(texts).per_text(word_vectors, dims)
            return pa.table(
                {"text": texts["text"], "embedding": to_vectors(normalize_rows(sums))}
            )

        blocks = _Blocks.of(df.select(col(text_column).alias("text")).distinct(), dims)
        vectors = blocks.meet(
            self.vectors, embed_block, "text string, embedding array<float>"
        )
        vectors = checkpoint(vectors.toDF(text_column, "embedding"))
        embedded = null_safe_join(df, vectors.hint("merge"), [text_column])
        zeros = array_repeat(lit(0).cast("float"), dims)
        return embedded.withColumns(
            {
                "embedding": coalesce("embedding", zeros),
                "error": lit(None).cast("string"),
            }
        )
