"""Test features and classifiers against Spark ML stages and NumPy reference implementations."""

import numpy as np
import pytest
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.support import assert_same_rows, day, physical_plan, rows_of, run_sql
from tonemill import schema
from tonemill.functions.text import Analyzer
from tonemill.models import kernels
from tonemill.models.baseline import fit_word_count_factors
from tonemill.models.experiments import compare_learners
from tonemill.models.features import Examples, TfidfFeatures
from tonemill.models.forest import ForestLearner
from tonemill.models.linear import LogisticLearner, NaiveBayesLearner
from tonemill.models.store import ModelStore, ModelNotFoundError, load_weights_table
from tonemill.models.training import (
    FeatureConfig,
    HoldoutSplit,
    fit_model,
    create_learner,
    train,
)
from tonemill.operators import vocabulary
from tonemill.plans import lexicon_sql, training
from tonemill.plans.tables import Tables
from tonemill.schema import PROBABILITIES, WORD_COUNTS

SMALL_LEARNERS = [
    LogisticLearner(max_iter=10),
    NaiveBayesLearner(),
    ForestLearner(20, 3),
]


@pytest.fixture(scope="module")
def tables(spark, small_data):
    return Tables(spark, small_data)


@pytest.fixture(scope="module")
def reviews(tables):
    return tables.read("stored_reviews")


@pytest.fixture(scope="module")
def features(tables, reviews):
    return FeatureConfig(tables.analyzer(), tables.lexicon(), vocabulary_size=200).fit(
        reviews
    )


@pytest.fixture(scope="module")
def examples(reviews, features):
    return Examples.of(reviews, features)


def collect_probabilities(predictions) -> np.ndarray:
    if dict(predictions.dtypes)["probability"] == "vector":
        predictions = predictions.withColumn(
            "probability", vector_to_array("probability")
        )
    return np.array(
        [probs for _, probs in rows_of(predictions, "key_hash", "probability")]
    )


def test_rejects_unknown_classifier_name():
    assert create_learner("random_forest", trees=5) == ForestLearner(5, 10, 12345)
    with pytest.raises(ValueError, match="unknown classifier 'svm'"):
        create_learner("svm")


def test_weighting_by_copies_matches_repeated_rows(tables, reviews):
    config = FeatureConfig(tables.analyzer(), tables.lexicon(), vocabulary_size=500)
    copies = F.col("label").cast("int") + 1
    weighted = config.fit(reviews, copies)
    repeated = config.fit(
        reviews.withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    )
    assert weighted.describe() == repeated.describe()


@pytest.mark.parametrize(
    ("learner", "stock"),
    [
        (NaiveBayesLearner(), NaiveBayes),
        (
            LogisticLearner(0.1),
            lambda: LogisticRegression(family="multinomial", regParam=0.1),
        ),
    ],
)
def test_linear_scoring_matches_spark_ml(examples, learner, stock):
    expected = collect_probabilities(
        stock().fit(examples.rows).transform(examples.rows)
    )
    assert collect_probabilities(
        learner.fit(examples).predict(examples.rows)
    ) == pytest.approx(expected, abs=1e-6)


def test_single_tree_matches_spark_ml(examples):
    num_features = examples.features.size
    tree = ForestLearner(
        trees=1, max_depth=3, features_per_node=num_features, bootstrap=False
    ).fit(examples)
    spark_tree = DecisionTreeClassifier(maxDepth=3, maxBins=256).fit(examples.rows)
    actual = tree.predict(examples.rows).select("key_hash", "prediction")
    assert_same_rows(
        actual, spark_tree.transform(examples.rows).select("key_hash", "prediction")
    )


def test_tree_splits_match_best_brute_force_gain(examples):
    num_features = examples.features.size
    tree = ForestLearner(
        trees=1, max_depth=4, features_per_node=num_features, bootstrap=False
    ).fit(examples)
    dense = examples.rows.select(
        "label", vector_to_array("features").alias("values")
    ).toArrow()
    counts = np.rint(kernels.lists_to_matrix(dense["values"]) / examples.features.units)
    one_hot = np.eye(3)[dense["label"].to_numpy().astype(int)]

    def purity(row_ids):
        return (one_hot[row_ids].sum(axis=0) ** 2).sum() / max(len(row_ids), 1)

    def gain(row_ids, feature, min_count):
        is_high = counts[row_ids, feature] >= min_count
        return purity(row_ids[is_high]) + purity(row_ids[~is_high]) - purity(row_ids)

    node_rows = {0: np.arange(len(counts))}
    gains = np.zeros(num_features)
    for node in tree.nodes.itertuples():
        row_ids = node_rows[node.Index]
        assert [node.negative, node.positive, node.neutral] == list(
            one_hot[row_ids].sum(axis=0)
        )
        if node.depth < 4:
            splits = [
                (f, count)
                for f in range(num_features)
                for count in np.unique(counts[row_ids, f])
            ]
            node_gain = (
                gain(row_ids, node.feature, node.min_count)
                if node.low != node.Index
                else 0
            )
            assert node_gain == pytest.approx(
                max(gain(row_ids, *split) for split in splits)
            )
            gains[node.feature] += node_gain
        if node.low != node.Index:
            is_high = counts[row_ids, node.feature] >= node.min_count
            node_rows[node.low], node_rows[node.low + 1] = (
                row_ids[~is_high],
                row_ids[is_high],
            )
    assert tree.importances() == pytest.approx(gains / gains.sum())


def test_forest_matches_spark_ml_within_seed_variation(examples):
    spark_forest, reseeded = (
        RandomForestClassifier(numTrees=150, maxDepth=6, seed=seed).fit(examples.rows)
        for seed in (1, 2)
    )
    forest = ForestLearner(trees=150, max_depth=6).fit(examples)
    expected = collect_probabilities(spark_forest.transform(examples.rows))
    seed_noise = np.abs(
        collect_probabilities(reseeded.transform(examples.rows)) - expected
    ).mean()
    assert (
        np.abs(collect_probabilities(forest.predict(examples.rows)) - expected).mean()
        < 1.5 * seed_noise
    )
    assert (
        np.corrcoef(forest.importances(), spark_forest.featureImportances.toArray())[
            0, 1
        ]
        > 0.95
    )


def test_forest_is_independent_of_partitioning_and_block_size(
    reviews, features, monkeypatch
):
    learner = ForestLearner(trees=10, max_depth=3)
    expected = fit_model(reviews, features, learner).classifier
    monkeypatch.setattr(kernels, "CELLS_PER_BLOCK", 5_000)
    assert fit_model(reviews.repartition(5), features, learner).classifier.nodes.equals(
        expected.nodes
    )


@pytest.mark.parametrize("depth", [0, 3, 9])
def test_traverse_trees_matches_reference_traversal(depth):
    rng = np.random.default_rng(0)
    num_trees = 5
    num_features = 12
    counts = rng.poisson(1, (131, num_features)).astype(np.int32)
    low = list(range(num_trees))
    depths = [0] * num_trees
    for node, level in enumerate(depths):
        if level < depth and rng.random() < 0.8:
            low[node] = len(low)
            low += [len(low), len(low) + 1]
            depths += [level + 1] * 2
    low, feature = np.array(low), rng.integers(num_features, size=len(low))
    min_count = np.where(
        low == range(len(low)), kernels.NEVER, rng.integers(1, 4, len(low))
    )
    expected = np.arange(num_trees)[:, None].repeat(len(counts), axis=1)
    for _ in range(depth):
        feature_counts = counts[np.arange(len(counts)), feature[expected]]
        expected = low[expected] + (feature_counts >= min_count[expected])
    sparse_counts = kernels.SparseCounts(
        *counts.nonzero(), counts[counts > 0], len(counts)
    )
    splits = kernels.NodeSplits(feature, min_count, low, num_trees, depth)
    assert (
        kernels.traverse_trees(sparse_counts, splits, num_features).tolist()
        == expected.tolist()
    )


def test_compare_learners_reuses_test_vectors(tables, reviews, monkeypatch):
    config = FeatureConfig(tables.analyzer(), tables.lexicon(), 200)
    split = HoldoutSplit(reviews)
    learners = {"plain": NaiveBayesLearner(), "smooth": NaiveBayesLearner(500)}
    expected = [
        train(split, config, learner).scores.accuracy for learner in learners.values()
    ]
    transform, calls = TfidfFeatures.transform, []
    monkeypatch.setattr(
        TfidfFeatures, "transform", lambda *args: calls.append(1) or transform(*args)
    )
    assert [
        row.accuracy for row in compare_learners(split, config, learners).collect()
    ] == expected
    assert len(calls) == 2


def test_sums_integer_fractional_and_large_class_weights_across_batches():
    first_batch = (
        np.array([7, 7, 2, 5]),
        np.array([0, 0, 2, 1]),
        np.array([2, 0.5, 1e9, 0]),
    )
    second_batch = np.array([7, 2]), np.array([1, 2]), np.array([1.0, 3.0])
    cells, sums = kernels.sum_class_weights([first_batch, second_batch])
    assert cells.tolist() == [2, 7]
    assert sums.T.tolist() == [[0, 0, 1e9 + 3], [2.5, 1, 0]]
    assert kernels.sum_class_weights([])[1].shape == (3, 0)


@pytest.mark.parametrize("share", [0, 0.05, 1])
def test_sparse_flatnonzero_matches_numpy(share):
    mask = np.random.default_rng(0).random((37, 11)) < share
    assert kernels.sparse_flatnonzero(mask).tolist() == np.flatnonzero(mask).tolist()


def test_forest_distinguishes_large_term_counts(frame, lexicon):
    # Synthetic reviews that differ only in the frequency of one term.
    rows = [
        (f"r{label}", "good " * count, label, None, 3, day(n), "b")
        for label, count in ((0.0, 300), (1.0, 600))
        for n in range(20)
    ]
    reviews = frame(schema.REVIEW, rows)
    features = TfidfFeatures.fit(reviews, Analyzer(), lexicon)
    scored = fit_model(reviews, features, ForestLearner(20, 3)).score(reviews)
    assert rows_of(scored.select("label", "prediction").distinct()) == [(0, 0), (1, 1)]


def test_vocabulary_fit_keeps_parallelism_and_merges_top_candidates(
    tables, reviews, monkeypatch
):
    monkeypatch.setattr(vocabulary, "checkpoint", lambda df: df)
    plan = physical_plan(
        vocabulary.Vocabulary.fit(reviews, tables.analyzer(), size=200).table
    )
    assert "Coalesce" not in plan
    assert "struct(part0" in plan.partition("TakeOrdered")[2]


def test_rejects_forest_too_large_to_broadcast(examples):
    with pytest.raises(ValueError, match="nodes"):
        ForestLearner(max_depth=25).fit(examples)


@pytest.mark.parametrize("learner", SMALL_LEARNERS)
@pytest.mark.parametrize("labels", [[0.0, 2.0], [2.0]])
def test_missing_classes_preserve_labels_and_get_zero_probability(
    frame, lexicon, learner, labels
):
    # Synthetic single-word reviews where the word determines the class.
    bodies = {0.0: "awful", 2.0: "okay"}
    rows = [
        (f"r{label}", bodies[label], label, None, 3, day(n), "b")
        for label in labels
        for n in range(20)
    ]
    reviews = frame(schema.REVIEW, rows)
    model = fit_model(reviews, TfidfFeatures.fit(reviews, Analyzer(), lexicon), learner)
    predictions = (
        model.score(reviews).select("label", "prediction", "p_positive").distinct()
    )
    assert rows_of(predictions) == [
        (label, label, pytest.approx(0)) for label in labels
    ]


def test_scoring_tokenizes_at_most_twice_without_shuffle(tables, reviews):
    plan = physical_plan(tables.saved_model().score(reviews))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("split(") == 2


@pytest.mark.parametrize("learner", SMALL_LEARNERS)
def test_save_load_round_trip_preserves_scores(
    spark, tables, reviews, learner, tmp_path
):
    bigrams = FeatureConfig(tables.analyzer(ngram_size=2), tables.lexicon(), 300).fit(
        reviews
    )
    model = fit_model(reviews, bigrams, learner)
    ModelStore(spark, str(tmp_path)).save(tables.saved_model())
    ModelStore(spark, str(tmp_path)).save(model)
    texts = tables.read("new_texts")
    assert_same_rows(
        ModelStore(spark, str(tmp_path)).load().score(texts), model.score(texts)
    )


def test_publish_requires_accuracy_above_threshold(spark, tables, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    model = tables.saved_model()
    assert not store.publish(model, 9 / 10)
    with pytest.raises(ModelNotFoundError, match="no model"):
        store.load()
    assert store.publish(model, 0.9001)
    assert store.load().features.terms == model.features.terms


def test_missing_or_empty_weights_table_raises_model_not_found(
    spark, frame, lexicon, tmp_path
):
    path = str(tmp_path / "weights")
    with pytest.raises(ModelNotFoundError, match="no model"):
        load_weights_table(spark, path, lexicon)
    frame(schema.MODEL_WEIGHTS, []).write.parquet(path)
    with pytest.raises(ModelNotFoundError, match="empty"):
        load_weights_table(spark, path, lexicon)


def test_weights_table_tolerates_missing_and_invalid_features(
    spark, frame, lexicon, tmp_path
):
    weights = [
        (5, "term", "the", 2, 1, 0, 0),
        (4, "term", "", 1, 9, 0, 0),
        (3, "term", "two\nlines", 1, 9, 0, 0),
        (2, "count", "positive", 7, 0, 1, 0),
        (1, "count", "unheard of", 1, 9, 0, 0),
    ]
    frame(schema.MODEL_WEIGHTS, weights).write.parquet(str(tmp_path / "weights"))
    model = load_weights_table(spark, str(tmp_path / "weights"), lexicon)
    scored = model.score(frame("body string", [["The  good two\nlines"], [None]]))
    assert rows_of(scored, "scores", "prediction") == [([0, 0, 0], 0), ([2, 1, 0], 0)]
    assert [sum(row) for row in rows_of(scored, *PROBABILITIES)] == pytest.approx(
        [1, 1]
    )


def test_rejects_weights_table_too_large_to_broadcast(spark, tables):
    with pytest.raises(ValueError, match="more than 104 rows"):
        load_weights_table(
            spark, tables.path("saved_model"), tables.lexicon(), max_terms=100
        )


def fit_reference_factors(labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit L2-regularized softmax regression factors by Newton's method on unaggregated rows."""
    targets = labels[:, None] == np.unique(labels)
    has_variance = counts.std(axis=0) > 0
    inputs = np.column_stack([np.ones(len(counts)), counts * has_variance])
    penalty = np.tile([0, *(1e-4 * counts.var(axis=0, ddof=1))], targets.shape[1])
    weights = np.zeros((targets.shape[1], 4))
    for _ in range(200):
        logits = inputs @ weights.T
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        gradient = ((probs - targets).T @ inputs).ravel() / len(
            inputs
        ) + penalty * weights.ravel()
        covariance = probs[:, :, None] * (np.eye(len(weights)) - probs[:, None, :])
        hessian = np.einsum("nab,ni,nj->aibj", covariance, inputs, inputs).reshape(
            weights.size, -1
        )
        step = np.linalg.lstsq(
            hessian / len(inputs) + np.diag(penalty), gradient, rcond=1e-13
        )[0]
        weights -= 0.3 * step.reshape(weights.shape)
    return np.exp(weights - weights.mean(axis=0))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_word_count_baseline_converges_to_optimum(spark, data_root, scale):
    counts_df = run_sql(
        f"{data_root}/{scale}", lexicon_sql.SENTIMENT_WORD_COUNTS
    ).to_pandas()
    expected = fit_reference_factors(
        counts_df["label"].to_numpy(), counts_df[list(WORD_COUNTS)].to_numpy()
    )
    actual = np.array(
        rows_of(training.word_count_softmax_fit(spark, f"{data_root}/{scale}"))
    )
    assert actual[:, 1:] == pytest.approx(expected, rel=1e-9)


def test_word_count_baseline_handles_two_classes_and_constant_feature(frame):
    rows = np.array(
        [(label, 3, n % 4 + label, n % 3) for label in (0, 2) for n in range(40)]
    )
    counts_df = frame(
        f"label double, {', '.join(f'{name} bigint' for name in WORD_COUNTS)}",
        rows.tolist(),
    )
    actual = np.array(rows_of(fit_word_count_factors(counts_df)))
    assert actual[:, 0].tolist() == [0, 2] and actual[:, 2].tolist() == [1, 1]
    assert actual[:, 1:] == pytest.approx(
        fit_reference_factors(rows[:, 0], rows[:, 1:]), rel=1e-9
    )
    assert rows_of(fit_word_count_factors(counts_df.where("label = 2"))) == [
        (2, 1, 1, 1, 1)
    ]
