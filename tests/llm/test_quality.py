import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import compression_quality as compression
from cohortlens.llm.boosting import fit_trees
from cohortlens.llm.quality_rules import apply_rules, measure

ODD = [(9001, None), (9002, ""), (9003, " \n\t"), (9004, "word " * 60_000), (9005, "\x00|<>")]


@pytest.fixture()
def corpus(spark, docs, prose, junk):
    rows = [(i, (prose if i % 4 else junk)(i, 40 + i % 60)) for i in range(900)]
    labels = spark.createDataFrame(
        [(i, 1 if i % 4 else 0) for i in range(900)] + [(3, None), (99_999, 1), (5, 1)], "doc_id long, quality int")
    return docs(rows + ODD), labels


def test_measures_equal_brute_force(prose):
    texts = ["", "a b\na b\n\n \n a b", prose(1) + " " + prose(1), "x " * 30, "a b c d e f g h i a b c d e f g h",
             "é # $ <b>\r\nA!", prose(5, 20) * 3]
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times, covered = Counter(windows), set()
        for i, window in enumerate(windows):
            if times[window] > 1:
                covered.update(range(i, i + 8))
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert measure(text.encode())[:5] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered)]


def test_rules_on_documents_not_learned_from(corpus):
    table, labels = corpus
    found = {r.doc_id: r for r in apply_rules(table, labels.where("doc_id % 5 != 0")).collect()}
    unseen = [i for i in range(900) if i % 5 == 0]
    assert np.mean([found[i].kept == bool(i % 4) for i in unseen]) > 0.95
    assert all(found[i].base_failed and not found[i].kept for i, _ in ODD)


def test_rules_without_labels_keep_what_passes_the_limits(corpus):
    table, labels = corpus
    found = apply_rules(table, labels.limit(0)).collect()
    assert len(found) == 905 and all(r.kept != r.base_failed for r in found)
    assert apply_rules(table.limit(0), labels).collect() == []


def test_trees_follow_directions_and_score_alike_in_spark(spark):
    draw = np.random.default_rng(0)
    x = draw.normal(size=(3000, 3))
    y = (x[:, 0] + np.sin(3 * x[:, 1]) + draw.normal(size=3000) * 0.5 > 0).astype(float)
    trees = fit_trees(x, y, [1, 0, -1])
    assert np.mean((trees.probability(x) > 0.5) == y) > 0.85
    grid = np.repeat(draw.normal(size=(50, 3)), 40, axis=0)
    for feature, way in ((0, 1), (2, -1)):
        moved = grid.copy()
        moved[:, feature] = np.tile(np.linspace(-3, 3, 40), 50)
        steps = np.diff(trees.log_odds(moved).reshape(50, 40), axis=1) * way
        assert steps.min() >= -1e-9
    table = spark.createDataFrame(x[:200].tolist(), "a double, b double, c double")
    scores = [r[0] for r in table.select(trees.column([F.col(c) for c in "abc"])).collect()]
    assert np.allclose(scores, trees.log_odds(x[:200]))


def test_compression_scores_on_held_out_documents(corpus):
    table, labels = corpus
    model = compression.fit(table, labels)
    found = compression.score(table, model).withColumn("held_out", compression.held_out()).collect()
    right = [(r.score >= compression.THRESHOLD) == bool(r.doc_id % 4) for r in found if r.held_out and r.doc_id < 900]
    assert len(found) == 905 and np.mean(right) > 0.95
    assert all(0 <= r.score <= 1 for r in found)


def test_compression_without_both_labels(corpus):
    table, labels = corpus
    for some in (labels.limit(0), labels.where("quality = 1")):
        model = compression.fit(table, some)
        assert all(r.score > 0.9 for r in compression.score(table, model).collect())
    assert compression.drop_low_quality(table.limit(0), labels).collect() == []


def test_labelled_ids_on_many_rows_keep_the_samples_bounded(docs, prose, junk):
    from cohortlens.llm import quality_rules
    table = docs([(i % 3, (prose if i % 3 else junk)(i, 30)) for i in range(300)])
    labels = table.sparkSession.createDataFrame([(0, 0), (1, 1), (2, 1)], "doc_id long, quality int")
    sample = compression.labelled_sample(table, labels, "quality", 9000).collect()
    assert len(sample) == len({r.doc_id for r in sample}) <= 3
    assert len(quality_rules.apply_rules(table, labels).collect()) == 300
    assert compression.score(table, compression.fit(table, labels)).count() == 300
