"""Uncertainty estimates for the attempts study: bootstrap, permutation test and balanced sampling.

``episodes`` is the output of ``attempts_per_episode``. Spark first aggregates interchangeable rows
into counts, and sampling runs on those counts, so its cost barely grows with the size of the log.
Samples depend only on the data and the seed, so task retries are deterministic.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, lit, pmod, xxhash64

from hintlens.functions.columns import let, alias_expressions
from hintlens.operators.effects import per_cohort
from hintlens.operators.skew import (
    SkewSafeWindow,
    count_before,
    count_in_group,
    lookup_join,
)
from hintlens.schema import EPISODE_KEY, QUESTION_KEY, STUDENT_KEY
from hintlens.session import materialize

RESAMPLES = 2000
SHUFFLES = 4000

# Average number of distinct student profiles resampled per task.
PROFILES_PER_SHARD = 1000

_PROFILE = [
    "hinted_episodes",
    "unhinted_episodes",
    "hinted_attempts",
    "unhinted_attempts",
]
_DIFFERENCE = (
    "hinted_attempts / hinted_episodes - unhinted_attempts / unhinted_episodes"
)
_BOTH_COHORTS = "hinted_episodes > 0 AND unhinted_episodes > 0"


def _create_rng(*numbers: int) -> np.random.Generator:
    return np.random.default_rng(
        [len(numbers), *(number % 2**64 for number in numbers)]
    )


def _shard_profiles(profiles: DataFrame) -> DataFrame:
    """Assign each profile a ``shard`` and add ``sizes``, its week's student counts per shard."""
    num_shards = ceil(count("*") / PROFILES_PER_SHARD).alias("shards")
    shards_per_week = profiles.groupBy("week_no").agg(num_shards)
    sharded_profiles = lookup_join(profiles, shards_per_week, ["week_no"]).withColumn(
        "shard", pmod(xxhash64(*_PROFILE), "shards")
    )
    shard_sizes = (
        sharded_profiles.groupBy("week_no", "shard")
        .agg(*alias_expressions(size="sum(count)"))
        .groupBy("week_no")
        .agg(*alias_expressions(sizes="sort_array(collect_list(struct(shard, size)))"))
    )
    return lookup_join(sharded_profiles, shard_sizes, ["week_no"])


def _bootstrap_differences(profiles: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Compute the ``difference`` in mean attempts for each week and resample with both cohorts.

    Uses an exact two-stage multinomial draw. Students are first allocated to shards, which every
    shard computes identically from the week's seed, and then to the profiles within each shard.
    """

    def resample_shard(key: tuple, shard: pa.Table) -> pa.Table:
        week_no, shard_id = (value.as_py() for value in key)
        shard_sizes = {
            entry["shard"]: entry["size"] for entry in shard["sizes"][0].as_py()
        }
        shard_probs = np.array(list(shard_sizes.values())) / sum(shard_sizes.values())
        shard_draws = _create_rng(seed, week_no).multinomial(
            sum(shard_sizes.values()), shard_probs, resamples
        )
        shard = shard.sort_by([(column, "ascending") for column in _PROFILE])
        profile_draws = _create_rng(seed, week_no, shard_id).multinomial(
            shard_draws[:, list(shard_sizes).index(shard_id)],
            shard["count"].to_numpy() / shard_sizes[shard_id],
        )
        totals = {
            column: profile_draws @ shard[column].to_numpy() for column in _PROFILE
        }
        return pa.table(
            {
                "week_no": pa.repeat(key[0], resamples),
                "resample": np.arange(resamples),
                **totals,
            }
        )

    schema = "week_no int, " + ", ".join(
        f"{name} bigint" for name in ("resample", *_PROFILE)
    )
    return (
        _shard_profiles(profiles)
        .groupBy("week_no", "shard")
        .applyInArrow(resample_shard, schema)
        .groupBy("week_no", "resample")
        .agg(*alias_expressions(**{column: f"sum({column})" for column in _PROFILE}))
        .filter(_BOTH_COHORTS)
        .select("week_no", *alias_expressions(difference=_DIFFERENCE))
    )


def bootstrap_hint_effect(
    episodes: DataFrame, resamples: int = RESAMPLES, seed: int = 0
) -> DataFrame:
    """Estimate each week's difference in mean attempts, with its standard error and 95% CI.

    This is a cluster bootstrap: each resample draws the week's number of students with replacement,
    keeping all of each student's episodes. Students with the same episode and attempt counts per
    cohort share a *profile*.
    """
    cohort_exprs = per_cohort(episodes="count(*)", attempts="sum(attempts)")
    student_totals = (
        episodes.groupBy("week_no", *STUDENT_KEY)
        .agg(*alias_expressions(**cohort_exprs))
        .fillna(0)
    )
    profiles = materialize(student_totals.groupBy("week_no", *_PROFILE).count())
    observed = (
        profiles.groupBy("week_no")
        .agg(
            *alias_expressions(
                students="sum(count)",
                **{column: f"sum({column} * count)" for column in _PROFILE},
            )
        )
        .filter(_BOTH_COHORTS)
        .select("week_no", "students", *alias_expressions(difference=_DIFFERENCE))
    )
    # Sum the resamples in sorted order so floating-point results are reproducible across runs.
    std_error = let(
        "sqrt(try_divide(squares, size(draws) - 1))",
        draws="sort_array(collect_list(difference))",
        mean="aggregate(draws, 0D, (sum, x) -> sum + x) / size(draws)",
        squares="aggregate(draws, 0D, (sum, x) -> sum + pow(x - mean, 2))",
    )
    bootstrap_stats = (
        _bootstrap_differences(profiles, resamples, seed)
        .groupBy("week_no")
        .agg(
            *alias_expressions(
                std_error=std_error,
                ci_low="percentile(difference, 0.025)",
                ci_high="percentile(difference, 0.975)",
            )
        )
    )
    return observed.join(bootstrap_stats, "week_no", "left")


def sample_permutation_totals(
    rng: np.random.Generator,
    values: np.ndarray,
    counts: np.ndarray,
    sample_size: int,
    num_samples: int,
) -> np.ndarray:
    """Return the sums of ``num_samples`` samples, each drawn from a histogram without replacement.

    Each item is selected by an independent Bernoulli trial, giving a uniform subset of random size.
    If the subset fits within the remainder of ``sample_size``, it is accepted and sampling
    continues on the unselected items. Otherwise it becomes the pool for the next iteration. The
    method is exact for a histogram of any size.
    """
    pool = np.tile(counts, (num_samples, 1))
    remaining = np.full(num_samples, sample_size)
    totals = np.zeros(num_samples, np.int64)
    while len(pending := np.flatnonzero(remaining)):
        available = pool[pending]
        selected = rng.binomial(
            available, (remaining[pending] / available.sum(axis=1))[:, None]
        )
        is_accepted = (selected.sum(axis=1) <= remaining[pending])[:, None]
        totals[pending] += selected * is_accepted @ values
        remaining[pending] -= (selected * is_accepted).sum(axis=1)
        pool[pending] = np.where(is_accepted, available - selected, selected)
    return totals


def permutation_test_hint_effect(
    episodes: DataFrame, shuffles: int = SHUFFLES, seed: int = 0
) -> DataFrame:
    """Compute a one-sided p-value per week for hinted episodes taking fewer attempts.

    The null hypothesis is that hints are assigned at random within each question. Permuting a
    question's labels is equivalent to sampling its hinted episodes from its attempts histogram, so
    each task processes only one row per distinct attempt count.
    """
    histogram = materialize(
        episodes.groupBy(*QUESTION_KEY, "attempts").agg(
            *alias_expressions(episodes="count(*)", hinted="count_if(hinted)")
        )
    )

    def permute_labels(question_key: tuple, bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("attempts")
        totals = sample_permutation_totals(
            _create_rng(seed, *(value.as_py() for value in question_key)),
            bins["attempts"].to_numpy(),
            bins["episodes"].to_numpy(),
            int(bins["hinted"].to_numpy().sum()),
            shuffles,
        )
        week_column = pa.repeat(question_key[0], shuffles)
        return pa.table(
            {"week_no": week_column, "shuffle": np.arange(shuffles), "total": totals}
        )

    null_distribution = (
        histogram.groupBy(*QUESTION_KEY)
        .applyInArrow(permute_labels, "week_no int, shuffle bigint, total bigint")
        .groupBy("week_no", "shuffle")
        .agg(*alias_expressions(total="sum(total)"))
    )
    observed = (
        histogram.groupBy(*QUESTION_KEY)
        .agg(
            *alias_expressions(
                seen="sum(hinted * attempts)",
                expected="sum(hinted) * (sum(episodes * attempts) / sum(episodes))",
                hinted="sum(hinted)",
                unhinted="sum(episodes - hinted)",
            )
        )
        .groupBy("week_no")
        .agg(
            *alias_expressions(
                hinted_attempts="sum(seen)",
                # Sum as decimals so the result does not depend on row order.
                expected_attempts="double(sum(CAST(expected AS decimal(38, 15))))",
                both_cohorts="sum(hinted) > 0 AND sum(unhinted) > 0",
            )
        )
        .filter("both_cohorts")
    )
    return (
        observed.join(null_distribution, "week_no")
        .groupBy("week_no", "hinted_attempts", "expected_attempts")
        .agg(
            *alias_expressions(
                p_value="(count_if(total <= hinted_attempts) + 1) / (count(*) + 1)"
            )
        )
    )


def balanced_cohort_sample(episodes: DataFrame, seed: int = 0) -> DataFrame:
    """Balance hinted and unhinted episodes per question by downsampling the larger cohort.

    Episodes are ranked by a seeded hash of their key, and those with the lowest hashes are kept.
    """
    hashed_episodes = episodes.withColumn("ticket", xxhash64(lit(seed), *EPISODE_KEY))
    ranked_episodes = SkewSafeWindow(
        keys=QUESTION_KEY, order=["ticket", *STUDENT_KEY]
    ).scan(
        hashed_episodes,
        hinted_before=count_before("hinted"),
        unhinted_before=count_before("NOT hinted"),
        hinted_size=count_in_group("hinted"),
        unhinted_size=count_in_group("NOT hinted"),
    )
    sample_condition = (
        "IF(hinted, hinted_before < unhinted_size, unhinted_before < hinted_size)"
    )
    return ranked_episodes.filter(sample_condition).select(*episodes.columns)
