"""Tests for odds, distribution and pricing functions against reference calculations."""

import math
from itertools import product

import pytest

from hoopline.functions import odds
from hoopline.functions.distributions import (
    digamma,
    gamma_poisson_cdf,
    log_gamma,
    poisson_cdf,
)
from hoopline.operators.markets import with_implied_means
from hoopline.operators.pricing import (
    build_probability_ladder,
    with_fair_line,
    with_outcome_probabilities,
)
from hoopline.plans.markets import market_implied_means
from tests.samples import make_prices_df
from tests.support import column, outcome_probabilities, poisson_at_most, run_sql


def test_american_odds(spark):
    result_df = spark.range(1).selectExpr(
        odds.payout("150"),
        odds.payout("-110"),
        odds.break_even_probability("-110"),
        odds.expected_profit("-110", win="0.55D", lose="0.45D"),
        odds.bookmaker_margin("-110", "-110"),
        odds.fair_odds("0.6D"),
        odds.fair_odds("0.4D"),
        odds.payout("0"),
    )
    assert tuple(result_df.first()) == pytest.approx(
        (1.5, 100 / 110, 110 / 210, 0.05, 1 / 21, -150, 150, None)
    )


def test_outcome_probabilities(spark):
    cases = list(
        product(
            [-2.0, 0.0, 1e-9, 2.0, 10.0, 599.9, 800.0],
            [-0.5, 0.0, 9.25, 9.5, 10.0, 600.0, 800.0, 999.5],
        )
    )
    priced_df = with_outcome_probabilities(
        spark.createDataFrame(cases, "projected_mean double, line double")
    )
    for rate, line, *probabilities in priced_df.collect():
        assert probabilities == pytest.approx(
            outcome_probabilities(rate, line), abs=1e-11
        )
        assert min(probabilities) >= 0 and sum(probabilities) == pytest.approx(1)


def test_extreme_and_missing_inputs(spark):
    cases = [
        (5.0, 1e300),
        (5.0, -1e300),
        (1e12, 3.0),
        (5.0, math.nan),
        (5.0, None),
        (None, 2.0),
        (math.nan, 2.5),
    ]
    priced_df = with_outcome_probabilities(
        spark.createDataFrame(cases, "projected_mean double, line double")
    )
    assert column(priced_df, "prob_over") == [0, 1, 1, None, None, None, None]


def test_large_means_do_not_underflow(spark):
    values = (
        spark.range(1)
        .selectExpr(poisson_cdf("800", "800D"), poisson_cdf("99500", "1e5"))
        .first()
    )
    assert tuple(values) == pytest.approx(
        (0.509402, poisson_at_most(99500, 1e5)), abs=1e-6
    )


@pytest.mark.parametrize(
    ("count", "shape", "rate"),
    [(0, 0.5, 6), (12, 48, 6), (300, 0.2, 0.01), (710, 7000, 10)],
)
def test_gamma_poisson_distribution(spark, count, shape, rate):
    def pmf(n):
        log_coefficient = (
            math.lgamma(shape + n) - math.lgamma(shape) - math.lgamma(n + 1)
        )
        return math.exp(
            log_coefficient
            + shape * math.log(rate / (rate + 1))
            - n * math.log(rate + 1)
        )

    actual = (
        spark.range(1)
        .selectExpr(gamma_poisson_cdf(count, f"{shape}D", f"{rate}D"))
        .first()[0]
    )
    assert actual == pytest.approx(math.fsum(map(pmf, range(count + 1))), abs=1e-10)


@pytest.mark.parametrize("value", [0.003, 1.0, 7.5, 4e6])
def test_gamma_functions(spark, value):
    actual = (
        spark.range(1).selectExpr(log_gamma(f"{value}D"), digamma(f"{value}D")).first()
    )
    numerical_derivative = (
        math.lgamma(value * 1.00001) - math.lgamma(value * 0.99999)
    ) / (value * 0.00002)
    assert actual[0] == pytest.approx(math.lgamma(value), rel=1e-13, abs=1e-11)
    assert actual[1] == pytest.approx(numerical_derivative, rel=1e-8)


def test_probability_ladder_is_non_decreasing(spark):
    ladder_df = build_probability_ladder(
        spark.createDataFrame([(0.3,), (7.0,)], "projected_mean double"), -1, 90
    )
    for rate in (0.3, 7.0):
        probabilities = column(
            ladder_df.filter(ladder_df.projected_mean == rate),
            "prob_at_most",
            "threshold",
        )
        assert probabilities == sorted(probabilities) and (
            probabilities[0],
            probabilities[-1],
        ) == (0, 1)


def test_fair_line_matches_brute_force_search(spark):
    rates = [(step / 17,) for step in range(1, 120)]
    for row in with_fair_line(
        spark.createDataFrame(rates, "projected_mean double")
    ).collect():
        best_threshold = min(
            range(20),
            key=lambda count: abs(poisson_at_most(count, row.projected_mean) - 0.5),
        )
        assert row.fair_line == best_threshold + 0.5


def assert_means_reproduce_prices(quotes):
    for quote in quotes:
        prob_under, _, prob_over = outcome_probabilities(quote.implied_mean, quote.line)
        assert prob_over / (prob_over + prob_under) == pytest.approx(
            quote.fair_prob_over, abs=1e-9
        )


def test_implied_means_reproduce_board_prices(spark, data_dir):
    quotes = market_implied_means(spark, data_dir).collect()
    valid_quote_filter = (
        "isfinite(line) AND line > 0 AND over_odds != 0 AND under_odds != 0"
    )
    expected = run_sql(
        data_dir,
        f"SELECT DISTINCT quote_id FROM prop_board WHERE {valid_quote_filter} ORDER BY 1",
    )
    assert (
        sorted(quote.quote_id for quote in quotes) == expected["quote_id"].to_pylist()
    )
    assert_means_reproduce_prices(quotes)


def test_implied_means_of_extreme_quotes(spark):
    odds_pairs = [(-110, -110), (100000, -100000), (-100000, 100000), (1, -1)]
    valid_quotes = [
        (1, "points", line, *pair)
        for line, pair in product([0.25, 1.0, 590.0, 999.5, 1000.0], odds_pairs)
    ]
    invalid_quotes = [
        (1, "points", 0.0, 100, 100),
        (1, "points", 2.5, None, 100),
        (1, "points", math.inf, 100, 100),
    ]
    solved_quotes = with_implied_means(
        make_prices_df(spark, *valid_quotes, *invalid_quotes)
    ).collect()
    assert len(solved_quotes) == len(valid_quotes)
    assert_means_reproduce_prices(solved_quotes)
    large_line_quote = with_implied_means(
        make_prices_df(spark, (1, "points", 1e15, -110, -110))
    ).first()
    assert large_line_quote.implied_mean == pytest.approx(1e15, rel=1e-9)
