"""The learned induction score: held-out accuracy on the sample tables, and
behaviour on hand-built profiles with odd rows."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cohortlens.operators import likelihood
from cohortlens.plans.likelihood import OUTPUT_COLUMNS, induction_likelihood, scored_players
from cohortlens.plans.report import load_profiles
from cohortlens.sources.tables import read_table
from support import data

PROFILE_DDL = (
    "player_id string, most_played_position string, games bigint, last_year int, "
    "woba double, total_ab bigint, inducted boolean, member boolean"
)
BALLOT_DDL = "player_id string, year_id int, category string, inducted string"


def _auc(scored, column):
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol=column)
    return ev.evaluate(scored)


def test_held_out_auc_beats_rate_alone(spark):
    # One fifth of the ballot players (by id hash) is held out of training.
    d = data("sf0.1")
    prof = load_profiles(spark, d)
    ballots = likelihood.ballot_players(read_table(spark, d, "halloffame"))
    rows = likelihood.training_rows(prof, ballots, 2017).withColumn("fold", F.abs(F.xxhash64("player_id")) % 5)
    train, test = rows.where("fold <> 0"), rows.where("fold = 0")
    assert test.where("label = 1").count() > 50
    model = likelihood.fit(train)
    auc = _auc(model.transform(test), "probability")
    rate_only = _auc(test, "woba_in")
    assert auc > 0.65
    assert auc > rate_only + 0.05


def test_job_scores_every_profile_once(spark):
    d = data("sf0.01")
    out = induction_likelihood(spark, d)
    assert tuple(out.columns) == OUTPUT_COLUMNS
    n_profiles = load_profiles(spark, d).count()
    got = out.select("player_id", "score", "on_ballot").collect()
    assert len(got) == n_profiles
    assert len({r.player_id for r in got}) == n_profiles
    assert all(0.0 <= r.score <= 1.0 for r in got)
    scores = [r.score for r in got]
    assert scores == sorted(scores, reverse=True)
    on_ballot = {
        r.player_id for r in read_table(spark, d, "halloffame").where("category = 'Player'").select("player_id").collect()
    }
    assert {r.player_id for r in got if r.on_ballot} == on_ballot & {r.player_id for r in got}


def test_strong_careers_outscore_weak_ones_on_hand_built_rows(spark):
    # Made-up players: inductees have long careers and high rates, the others
    # short careers and low rates; the odd rows carry NULLs and a position the
    # training rows never had.
    prof_rows, ballot_rows = [], []
    for i in range(40):
        pid = f"in{i:03d}"
        prof_rows.append((pid, "OF" if i % 2 else "SS", 1500 + i, 1950 + i % 30, 0.38 + i * 0.001, 7000 + 10 * i, True, True))
        ballot_rows.append((pid, 1990, "Player", "Y"))
    for i in range(120):
        pid = f"out{i:03d}"
        prof_rows.append((pid, "OF" if i % 2 else "SS", 300 + i, 1950 + i % 30, 0.28 + (i % 20) * 0.001, 900 + 5 * i, False, False))
        ballot_rows.append((pid, 1990, "Player", "N"))
    odd = [
        ("nullrate", "C", 10, 1960, None, 0, False, False),
        ("nullpos", None, None, 1961, 0.5, 3, False, False),
        ("newpos", "DH", 400, 1999, 0.31, 1200, False, False),
        ("strong_unballoted", "OF", 1800, 1970, 0.40, 8000, False, False),
        ("weak_unballoted", "OF", 200, 1970, 0.27, 700, False, False),
    ]
    prof = spark.createDataFrame(prof_rows + odd, PROFILE_DDL)
    hof = spark.createDataFrame(ballot_rows, BALLOT_DDL)
    got = {r.player_id: r for r in scored_players(prof, hof, cutoff=2017).collect()}
    assert len(got) == len(prof_rows) + len(odd)
    assert got["strong_unballoted"].score > 0.8
    assert got["weak_unballoted"].score < 0.2
    assert not got["strong_unballoted"].on_ballot and got["in000"].on_ballot
    for pid in ("nullrate", "nullpos", "newpos"):
        assert 0.0 <= got[pid].score <= 1.0


def test_nobody_is_scored_by_a_model_fitted_on_them(spark, monkeypatch):
    # Made-up careers; the training rows and the scored rows of each model are recorded.
    prof = spark.createDataFrame([(f"p{k}", "OF", 500, 1950, 0.3 + k / 1000, 2000, k % 3 == 0, False) for k in range(40)], PROFILE_DDL)
    hof = spark.createDataFrame([(f"p{k}", 1990, "Player", "Y" if k % 3 == 0 else "N") for k in range(40)], BALLOT_DDL)
    ids = lambda df: {r.player_id for r in df.select("player_id").collect()}
    fitted, scored = [], []
    fit, score = likelihood.fit, likelihood.score
    monkeypatch.setattr(likelihood, "fit", lambda rows: fitted.append(ids(rows)) or fit(rows))
    monkeypatch.setattr(likelihood, "score", lambda model, rows: scored.append(ids(rows)) or score(model, rows))
    scored_players(prof, hof)
    assert set.union(*scored) == ids(prof) and all(fitted)
    assert not any(a & b for a, b in zip(fitted, scored, strict=True))


def test_players_after_the_cutoff_are_scored_but_not_trained_on(spark):
    # Made-up rows: the only inductee retired after the cutoff, so training
    # sees one class and every score is the same.
    prof = spark.createDataFrame(
        [(f"p{i}", "OF", 500, 1950, 0.3 + i / 1000, 2000, False, False) for i in range(20)]
        + [("late", "OF", 2000, 2020, 0.45, 9000, True, True)],
        PROFILE_DDL,
    )
    hof = spark.createDataFrame(
        [(f"p{i}", 1990, "Player", "N") for i in range(20)] + [("late", 2025, "Player", "Y")], BALLOT_DDL
    )
    got = scored_players(prof, hof, cutoff=2017).collect()
    assert len(got) == 21
    assert len({round(r.score, 12) for r in got}) == 1


def test_scoring_plan_stays_on_the_jvm(spark):
    d = data("sf0.01")
    prof = load_profiles(spark, d)
    scored = scored_players(prof, read_table(spark, d, "halloffame"))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                   "SinglePartition"):
        assert banned not in plan
    # Ballots are reduced to one row per player before they meet the profiles.
    assert "HashAggregate(keys=[player_id" in plan


def test_scores_do_not_depend_on_shuffle_settings(spark):
    d = data("sf0.01")
    prof = load_profiles(spark, d)
    hof = read_table(spark, d, "halloffame")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    runs = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            runs.append({r.player_id: r.score for r in scored_players(prof, hof).collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert runs[0].keys() == runs[1].keys()
    assert all(abs(runs[0][k] - runs[1][k]) <= 1e-12 for k in runs[0])
