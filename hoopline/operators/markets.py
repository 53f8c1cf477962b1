"""Market analytics on sportsbook quotes: active and best prices, consensus, arbitrage and line movement.

Latest and best quotes are selected with aggregates rather than windows, so a heavily quoted prop is
partially aggregated on each executor before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions import odds
from hoopline.functions.columns import with_sql_columns, aliased_exprs
from hoopline.functions.distributions import poisson_cdf_with_approximation
from hoopline.functions.times import month_of, seconds_between
from hoopline.operators.cumulative import describe_counts
from hoopline.operators.quotes import (
    FINITE_LINE,
    HAS_PROP_AND_BOOK,
    PRICE_COLUMNS,
    PROP_KEYS,
    PROP_BOOK_KEYS,
    TWO_SIDED,
    deduplicate_quotes,
    filter_priceable,
)
from hoopline.operators.sequences import HistorySpec, previous_value, with_history
from hoopline.operators.skew import repartition_for_compute, join_lookup
from hoopline.sources.tables import create_small_dataframe
from hoopline.sources.workspace import materialize

# Two prices are an arbitrage if their total cost is below this. It is just under 1 to allow for rounding error.
ARBITRAGE_COST_THRESHOLD = "0.999999999D"

_BISECTION_STEPS = 44


def get_active_quotes(board: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each book's latest priceable quote per prop and line. Null odds in it withdraw an older price."""
    quote_fields = ", ".join(
        ["quoted_at", "quote_id", "over_odds", "under_odds", *extra_columns]
    )
    return (
        filter_priceable(board)
        .filter(HAS_PROP_AND_BOOK)
        .groupBy(*PROP_BOOK_KEYS, "line")
        .agg(*aliased_exprs(latest=f"max(struct({quote_fields}))"))
        .selectExpr(*PROP_BOOK_KEYS, "line", "latest.*")
    )


def get_best_offers(board: DataFrame) -> DataFrame:
    """Return the number of ``books`` and the cheapest active offer on each side, per prop and line.

    ``best_over`` and ``best_under`` are structs of ``cost``, ``quote_id``, ``odds`` and ``sportsbook``, or null
    if no book offers the side. Ties are broken by the lowest ``quote_id``.
    """

    def best_offer_expr(side: str) -> str:
        offer = f"struct({odds.break_even_probability(f'{side}_odds')} AS cost, quote_id, {side}_odds AS odds, sportsbook)"
        return f"min({offer}) FILTER (WHERE {side}_odds IS NOT NULL)"

    agg_exprs = aliased_exprs(
        books="count(*)",
        best_over=best_offer_expr("over"),
        best_under=best_offer_expr("under"),
    )
    return get_active_quotes(board).groupBy(*PROP_KEYS, "line").agg(*agg_exprs)


def select_main_quotes(active_quotes: DataFrame) -> DataFrame:
    """Select the most evenly priced two-sided active quote per prop and book. Ties go to the lowest line."""
    imbalance = f"round(abs({odds.break_even_probability('over_odds')} - {odds.break_even_probability('under_odds')}), 9)"
    agg_exprs = aliased_exprs(
        main=f"min(struct({imbalance} AS imbalance, {', '.join(PRICE_COLUMNS)}))"
    )
    return (
        active_quotes.filter(TWO_SIDED)
        .groupBy(*PROP_BOOK_KEYS)
        .agg(*agg_exprs)
        .selectExpr(*PROP_BOOK_KEYS, "main.*")
    )


def compute_consensus_lines(board: DataFrame) -> DataFrame:
    """Compute the median and range of the books' main lines for each prop."""
    agg_exprs = aliased_exprs(
        books="count(*)",
        consensus_line="median(line)",
        low_line="min(line)",
        high_line="max(line)",
    )
    return (
        select_main_quotes(get_active_quotes(board)).groupBy(*PROP_KEYS).agg(*agg_exprs)
    )


def project_from_market(board: DataFrame, market_labels: DataFrame) -> DataFrame:
    """Add to every quote the number of other ``books`` on its prop, and the median of their implied means.

    That median is ``projected_mean``. Each book counts once, with its main line. Books and market labels are
    trimmed and lowercased for comparison, and labels that map to the same ``target_stat`` are grouped together.
    """
    stat_lookup = market_labels.selectExpr("market AS _label", "target_stat AS _stat")
    labelled = join_lookup(
        with_sql_columns(
            board, _label="lower(trim(market))", _book="lower(trim(sportsbook))"
        ),
        stat_lookup,
        ["_label"],
    )
    normalized = with_sql_columns(labelled, _stat="coalesce(_stat, _label)")
    main_quotes = materialize(
        select_main_quotes(
            get_active_quotes(
                with_sql_columns(normalized, market="_stat", sportsbook="_book")
            )
        )
    )
    join_keys = ["game_id", "player_id", "_stat"]
    agg_exprs = aliased_exprs(
        _views="sort_array(collect_list(struct(implied_mean, sportsbook)))"
    )
    means_by_prop = materialize(
        with_sql_columns(with_implied_means(main_quotes), _stat="market")
        .groupBy(*join_keys)
        .agg(*agg_exprs)
    )
    other_book_means = "coalesce(filter(_views, view -> view.sportsbook != _book).implied_mean, array())"
    projected = with_sql_columns(
        with_sql_columns(
            join_lookup(normalized, means_by_prop, join_keys), _others=other_book_means
        ),
        books="bigint(size(_others))",
        projected_mean="(get(_others, (size(_others) - 1) >> 1) + get(_others, size(_others) >> 1)) / 2",
    )
    return projected.drop("_label", "_book", "_stat", "_views", "_others")


def find_arbitrage_pairs(board: DataFrame) -> DataFrame:
    """Find arbitrages that pair a best over with a best under at the same or a higher line.

    A running minimum over each prop's lines prefilters to the offers that have a matching leg, which
    keeps the join small.
    """
    line_window = f"PARTITION BY {', '.join(PROP_KEYS)} ORDER BY line"
    offers = with_sql_columns(
        get_best_offers(board),
        cheapest_over_below=f"min(best_over.cost) OVER ({line_window})",
        cheapest_under_above=f"min(best_under.cost) OVER ({line_window} DESC)",
    )

    def select_legs(side: str, opposite_cost: str) -> DataFrame:
        return offers.filter(
            f"best_{side}.cost + {opposite_cost} < {ARBITRAGE_COST_THRESHOLD}"
        ).selectExpr(
            *PROP_KEYS,
            f"line AS {side}_line",
            f"best_{side}.quote_id AS {side}_quote_id",
            f"best_{side}.cost AS {side}_cost",
        )

    pairs = select_legs("over", "cheapest_under_above").join(
        select_legs("under", "cheapest_over_below"), list(PROP_KEYS)
    )
    return pairs.filter(
        f"over_line <= under_line AND over_cost + under_cost < {ARBITRAGE_COST_THRESHOLD}"
    ).selectExpr(
        *PROP_KEYS,
        "over_line",
        "under_line",
        "over_quote_id",
        "under_quote_id",
        "over_cost + under_cost AS total_cost",
        "1 / (over_cost + under_cost) - 1 AS arb_return",
    )


def get_opening_and_closing_quotes(history: DataFrame) -> DataFrame:
    """Return the first and last priceable pregame quotes and the line range, per prop and book.

    ``opening`` and ``closing`` are structs of the full quote, which avoids a join back to the archive.
    """
    detail_columns = ("game_start", *PRICE_COLUMNS)
    pregame = filter_priceable(history).filter(
        f"{HAS_PROP_AND_BOOK} AND quoted_at < game_start"
    )
    quote = f"struct(quoted_at, quote_id, {', '.join(detail_columns)})"
    agg_exprs = aliased_exprs(
        quotes="count(*)",
        opening=f"min({quote})",
        closing=f"max({quote})",
        low_line="min(line)",
        high_line="max(line)",
    )
    return (
        deduplicate_quotes(pregame, *PROP_BOOK_KEYS, "quoted_at", *detail_columns)
        .groupBy(*PROP_BOOK_KEYS)
        .agg(*agg_exprs)
    )


def with_line_changes(
    quotes: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Add the previous quote for the same prop and book, and the line change since that quote."""
    history_spec = HistorySpec(
        "_place",
        recent={
            "prev_quote_id": previous_value("quote_id"),
            "prev_line": previous_value("line"),
        },
    )
    series = with_history(
        quotes, PROP_BOOK_KEYS, ["quoted_at", "quote_id"], history_spec, sized_like
    )
    return with_sql_columns(series, line_change="line - prev_line").drop("_place")


def compute_move_leaders(history: DataFrame) -> DataFrame:
    """Compute how often each book was first to move a line in a direction that another book also moved it.

    Only a book's first pregame move per prop and direction counts. Books that tie for first all count
    as leaders, and ``mean_lag_seconds`` covers only the moves in which the book followed.
    """
    pregame = history.filter(
        f"{HAS_PROP_AND_BOOK} AND {FINITE_LINE} AND quoted_at < game_start"
    )
    series = with_line_changes(
        deduplicate_quotes(pregame, *PROP_BOOK_KEYS, "quoted_at", "line"),
        sized_like=pregame,
    )
    move_keys = [*PROP_KEYS, "upward"]
    first_moves = materialize(
        with_sql_columns(series.filter("line_change != 0"), upward="line_change > 0")
        .groupBy(*move_keys, "sportsbook")
        .agg(*aliased_exprs(moved_at="min(quoted_at)"))
    )
    shared_moves = (
        first_moves.groupBy(*move_keys)
        .agg(*aliased_exprs(books="count(*)", led_at="min(moved_at)"))
        .filter("books > 1")
    )
    lags = join_lookup(first_moves, shared_moves, move_keys, "inner").withColumn(
        "lag", seconds_between("led_at", "moved_at")
    )
    return lags.groupBy("sportsbook").agg(
        *aliased_exprs(
            moves="count(*)",
            led="count_if(lag = 0)",
            lead_share="avg(int(lag = 0))",
            mean_lag_seconds="avg(nullif(lag, 0))",
        )
    )


def compute_margin_rollup(history: DataFrame) -> DataFrame:
    """Compute the margin's count, mean and exact median by book, market and month, rolled up to a grand total."""
    dimensions = ["sportsbook", "market", "quote_month"]
    valid_quotes = history.filter(TWO_SIDED).dropna(
        subset=["sportsbook", "market", "quoted_at"]
    )
    quotes = with_sql_columns(
        valid_quotes.withColumn("quote_month", month_of("quoted_at")),
        margin=odds.bookmaker_margin(),
    )
    counts = (
        deduplicate_quotes(quotes, *dimensions, "margin")
        .groupBy(*dimensions, "margin")
        .count()
    )
    grouping_sets = [
        [*dimensions[:depth], "margin"] for depth in range(len(dimensions) + 1)
    ]
    rolled_up = counts.groupingSets(grouping_sets, *dimensions, "margin").agg(
        *aliased_exprs(count="sum(count)")
    )
    return describe_counts(
        _with_zero_row(rolled_up, "count"), dimensions, "margin"
    ).selectExpr(
        *dimensions, "count AS quotes", "mean AS mean_margin", "median AS median_margin"
    )


def with_implied_means(quotes: DataFrame) -> DataFrame:
    """Filter to two-sided quotes with a positive line, and add the Poisson mean at which their price is fair.

    Prices have low cardinality, so each distinct line and probability is solved once and joined back.
    """
    priced = with_sql_columns(
        quotes.filter(f"{TWO_SIDED} AND {FINITE_LINE} AND line > 0"),
        fair_prob_over=odds.fair_over_probability(),
    )
    price_keys = ["line", "fair_prob_over"]
    implied_means = _solve_means(
        repartition_for_compute(priced.select(*price_keys).distinct(), "fair_prob_over")
    )
    return join_lookup(
        priced, implied_means.select(*price_keys, "implied_mean"), price_keys
    )


def _solve_means(prices: DataFrame) -> DataFrame:
    """Solve for the mean by bisection on its square root, which lies within 8 of the line's square root."""
    prices_with_cutoff = with_sql_columns(
        prices, _below="line - if(line % 1 = 0, 1, line % 1)"
    )
    prob_under = poisson_cdf_with_approximation("_below", "root * root")
    prob_over = f"(1 - if(line % 1 = 0, {poisson_cdf_with_approximation('line', 'root * root')}, under))"
    is_too_low = f"exists(array({prob_under}), under -> {prob_over} * (1 - fair_prob_over) < under * fair_prob_over)"
    step = f"transform(array(low + pow(2, 4 - step)), root -> if({is_too_low}, root, low))[0]"
    root = f"aggregate(sequence(1, {_BISECTION_STEPS}), greatest(0D, sqrt(line) - 8), (low, step) -> {step})"
    return with_sql_columns(prices_with_cutoff, implied_mean=f"pow({root}, 2)")


def estimate_coverage(history: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Count rows and estimate distinct players and props, by book and month with subtotals.

    Rows are aggregated into theta sketches once, and subtotals are unions of those. The standard error is about
    ``2 ** (-precision_bits / 2)``, and counts below ``2 ** precision_bits`` are exact.
    """
    monthly_sketches = (
        history.filter(f"{HAS_PROP_AND_BOOK} AND quoted_at IS NOT NULL")
        .groupBy("sportsbook", month_of("quoted_at").alias("quote_month"))
        .agg(
            F.count("*").alias("quote_rows"),
            F.theta_sketch_agg("player_id", precision_bits).alias("players"),
            F.theta_sketch_agg(F.xxhash64(*PROP_KEYS), precision_bits).alias("props"),
        )
    )
    rolled_up = _with_zero_row(monthly_sketches, "quote_rows").rollup(
        "sportsbook", "quote_month"
    )
    estimates = rolled_up.agg(
        F.sum("quote_rows").alias("quote_rows"),
        F.theta_sketch_estimate(F.theta_union_agg("players", precision_bits)).alias(
            "players"
        ),
        F.theta_sketch_estimate(F.theta_union_agg("props", precision_bits)).alias(
            "props"
        ),
        F.grouping("sportsbook").alias("is_total"),
    )
    return estimates.filter("quote_rows > 0 OR is_total = 1").drop("is_total")


def _with_zero_row(counts: DataFrame, count_column: str) -> DataFrame:
    """Append a zero-count row, so that there is a grand total even if no quote qualifies."""
    return counts.unionByName(
        create_small_dataframe(counts.sparkSession, [(0,)], f"{count_column} bigint"),
        allowMissingColumns=True,
    )


def estimate_most_quoted_players(
    history: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find the players with about ``min_share`` of all rows or more, using one fixed-size frequent-items sketch.

    The sketch is sized to keep the error in each count below a quarter of that share.
    """
    top_k = int(1 / min_share) + 1
    max_items_tracked = int(12 / min_share)
    sketch = history.filter("player_id IS NOT NULL").agg(
        *aliased_exprs(
            frequent=f"approx_top_k(player_id, {top_k}, {max_items_tracked})",
            total_rows="count(*)",
        )
    )
    players = sketch.selectExpr(
        "inline(frequent) AS (player_id, quote_rows)", "total_rows"
    )
    return players.filter(f"quote_rows >= {min_share} * total_rows")
