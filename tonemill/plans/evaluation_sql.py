"""DuckDB reference queries for the evaluation jobs."""

from tonemill.plans import shared_sql as sql

_SCORED = """scored AS (
    SELECT *, (label = prediction)::INTEGER AS hit,
           probability[prediction::INTEGER + 1] AS confidence
    FROM prediction_log WHERE prediction IS NOT NULL)"""

CLASS_PRECISION_RECALL = f"""
WITH {_SCORED}
SELECT run_id, code AS label, support, predicted, correct,
       coalesce(correct / nullif(predicted, 0), 0) AS class_precision,
       coalesce(correct / nullif(support, 0), 0) AS class_recall,
       coalesce(2 * correct / nullif(support + predicted, 0), 0) AS f1
FROM (SELECT run_id, code, count(*) FILTER (label = code) AS support,
             count(*) FILTER (prediction = code) AS predicted,
             count(*) FILTER (label = code AND prediction = code) AS correct
      FROM scored, {sql.CLASS_CODES} GROUP BY run_id, code)"""

ACCURACY_AND_F1 = f"""
SELECT run_id, sum(support)::BIGINT AS scored, sum(correct) / sum(support) AS accuracy,
       sum(f1 * support) / sum(support) AS weighted_f1
FROM ({CLASS_PRECISION_RECALL})
GROUP BY run_id"""

CONFUSION_MATRIX = f"""
WITH {_SCORED}
SELECT run_id, actual.code AS label, guess.code AS prediction,
       count(*) FILTER (scored.label = actual.code AND scored.prediction = guess.code) AS reviews
FROM scored, {sql.CLASS_CODES} AS actual, {sql.CLASS_CODES} AS guess
GROUP BY 1, 2, 3"""

CONFIDENCE_CALIBRATION = f"""
WITH {_SCORED}
SELECT run_id, least(floor(10 * confidence), 9)::INTEGER AS bin, count(*) AS scored,
       avg(confidence) AS mean_confidence, avg(hit) AS accuracy,
       avg(-ln(greatest(probability[label::INTEGER + 1], 1e-15))) AS log_loss
FROM scored
WHERE probability IS NOT NULL
GROUP BY ALL"""

CLASS_ROC_AUC = f"""
WITH ranked AS (
    SELECT run_id, code, label = code AS is_member,
           rank() OVER (PARTITION BY run_id, code ORDER BY score)
               + (count(*) OVER (PARTITION BY run_id, code, score) - 1) / 2 AS mid_rank
    FROM (SELECT *, probability[code::INTEGER + 1] AS score
          FROM prediction_log, {sql.CLASS_CODES} WHERE probability IS NOT NULL))
SELECT run_id, code AS label, count(*) FILTER (is_member) AS members,
       count(*) FILTER (NOT is_member) AS others,
       (sum(mid_rank) FILTER (is_member) - members * (members + 1) / 2)
           / nullif(members * "others", 0) AS auc
FROM ranked
GROUP BY run_id, code"""

PUBLISH_GATE = f"""
WITH {_SCORED}
SELECT *, max(run_id) FILTER (published) OVER (ORDER BY run_id) AS live_run_id
FROM (SELECT run_id, avg(hit) AS accuracy, 10 * sum(hit) > 9 * count(*) AS published
      FROM scored GROUP BY run_id)"""

RUN_DISAGREEMENT = f"""
WITH {_SCORED}, once AS (SELECT DISTINCT * FROM scored)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS shared,
       count(*) FILTER (a.prediction <> b.prediction) AS disagree,
       count(*) FILTER (a.hit = 1 AND b.hit = 1) AS both_right,
       count(*) FILTER (a.hit = 1 AND b.hit = 0) AS only_a_right,
       count(*) FILTER (a.hit = 0 AND b.hit = 1) AS only_b_right,
       count(*) FILTER (a.hit = 0 AND b.hit = 0) AS both_wrong
FROM once AS a JOIN once AS b USING ({sql.KEY})
WHERE a.run_id < b.run_id
GROUP BY 1, 2"""

PREVIEW_PREDICTIONS = f"""
WITH {_SCORED}
SELECT run_id, {sql.KEY}, body, stars, logged.label, prediction, probability
FROM (SELECT DISTINCT * FROM scored) AS logged JOIN stored_reviews USING ({sql.KEY})
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY {sql.KEY_ORDER}) <= 5"""

CONFIDENT_ERRORS = f"""
WITH {_SCORED}
SELECT run_id, logged.label,
       row_number() OVER (PARTITION BY run_id, logged.label
                          ORDER BY confidence DESC, {sql.KEY})::INTEGER AS error_rank,
       {sql.KEY}, prediction, confidence, stars, body
FROM (SELECT DISTINCT * FROM scored WHERE hit = 0 AND probability IS NOT NULL) AS logged
LEFT JOIN stored_reviews USING ({sql.KEY})
QUALIFY error_rank <= 20"""

ACCURACY_BY_STARS_AND_LENGTH = f"""
WITH {_SCORED}
SELECT run_id, stars,
       CASE WHEN length(body) >= 1000 THEN 'long' WHEN length(body) >= 200 THEN 'medium'
            ELSE 'short' END AS length_band,
       count(*) AS scored, avg(hit) AS accuracy
FROM scored JOIN stored_reviews USING ({sql.KEY})
GROUP BY ALL"""
