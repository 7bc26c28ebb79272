"""Replaying the read API's request log against the view and rating logs.

``parse_requests`` routes every request as the API would; ``serve_card_requests``
answers every card request with the card as it stood when it was served, using as-of
view counts (``operators.asof``) rather than re-scanning a movie's history per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions import routes as R
from cinetally.functions.categories import CATEGORIES
from cinetally.functions.timecols import ceil_second, from_micros, micros
from cinetally.operators.asof import counts_before
from cinetally.operators.cards import COUNTER_COLUMNS, HORIZONS
from cinetally.operators.decode import DECODED_VIEWS_SQL as _VIEWS
from cinetally.operators.pairs import PAIRS_SQL


def parse_requests(requests: DataFrame) -> DataFrame:
    """``request_id, route, movie_id, direction, metric, status`` per request.

    Unmatched paths get status 404, a matched route with a method other than exactly
    ``GET`` 405, a card id that is not a 32-bit integer or an unknown metric 500, and
    everything else 200.
    """
    path = F.col("path")
    card_id = F.regexp_extract(path, R.CARD_PATH, 1)
    direction = F.regexp_extract(path, R.BOARD_PATH, 1)
    metric = F.regexp_extract(path, R.BOARD_PATH, 2)
    is_card = path.rlike(R.CARD_PATH)
    is_board = path.rlike(R.BOARD_PATH)
    route = F.when(is_card, F.lit("card")).when(is_board, F.lit("board"))
    movie_id = F.when(is_card, R.int32_of(card_id))
    status = (F.when(route.isNull(), F.lit(404))
              .when(F.col("method") != F.lit("GET"), F.lit(405))
              .when(is_card & movie_id.isNull(), F.lit(500))
              .when(is_board & ~metric.isin(*R.METRICS), F.lit(500))
              .otherwise(F.lit(200)))
    return requests.select(
        "request_id", route.alias("route"), movie_id.alias("movie_id"),
        F.when(is_board, direction).alias("direction"),
        F.when(is_board, metric).alias("metric"),
        status.cast("int").alias("status"))


def card_requests(requests: DataFrame) -> DataFrame:
    """Served card requests: ``request_id, _id, at`` (the time they were served)."""
    routed = parse_requests(requests)
    return (requests.select("request_id", F.col("ts").alias("at"))
            .join(routed.where((F.col("route") == "card") & (F.col("status") == 200)),
                  "request_id")
            .select("request_id", F.col("movie_id").alias("_id"), "at"))


def board_requests(requests: DataFrame) -> DataFrame:
    """Served top-ten requests: ``request_id, at, direction, metric``."""
    routed = parse_requests(requests)
    return (requests.select("request_id", F.col("ts").alias("at"))
            .join(routed.where((F.col("route") == "board") & (F.col("status") == 200)),
                  "request_id")
            .select("request_id", "at", "direction", "metric"))


def cards_at(views: DataFrame, asks: DataFrame, chunk: str | float = "1 minute") -> DataFrame:
    """Cards for ``(request_id, _id, at)`` rows, each as of its own ``at``.

    With T = at and C its round-up to a whole second, four as-of counts per request
    give every horizon: past = counts before T + 1 us; each trailing count is
    counts before min(C, T + 1 us) minus counts before C - W.
    """
    t_next = from_micros(micros("at") + F.lit(1))
    c = ceil_second("at")
    upper = F.least(c, t_next)
    marks = [("past", t_next), ("upper", upper)] + [
        (h, from_micros(micros(c) - F.lit(w * 1_000_000))) for h, w in HORIZONS if w]
    probes = None
    for i, (_, at) in enumerate(marks):
        p = asks.select((F.col("request_id") * F.lit(len(marks)) + F.lit(i)).alias("probe_id"),
                        "_id", at.alias("at"))
        probes = p if probes is None else probes.unionByName(p)
    counts = counts_before(views, probes, chunk)
    n = len(marks)
    wide = counts.groupBy((F.col("probe_id") / F.lit(n)).cast("long").alias("request_id")).agg(
        *[F.max(F.when(F.col("probe_id") % n == i, F.col(c))).alias(f"{name}__{c}")
          for i, (name, _) in enumerate(marks) for c in CATEGORIES],
        F.max(F.when(F.col("probe_id") % n == 0, F.col("title"))).alias("title"))
    cols = {}
    for h, w in HORIZONS:
        for cat in CATEGORIES:
            if w is None:
                cols[f"{h}_{cat}"] = F.col(f"past__{cat}")
            else:
                cols[f"{h}_{cat}"] = F.col(f"upper__{cat}") - F.col(f"{h}__{cat}")
    view_count = sum((cols[f"past_{x}"] for x in CATEGORIES[1:]), cols[f"past_{CATEGORIES[0]}"])
    answered = wide.select("request_id", F.coalesce("title", F.lit("")).alias("title"),
                           view_count.alias("view_count"),
                           *[cols[name].alias(name) for name in COUNTER_COLUMNS])
    return asks.select("request_id", "_id").join(answered, "request_id", "inner").select(
        "request_id", "_id", "title", "view_count", *COUNTER_COLUMNS)


def serve_card_requests(requests: DataFrame, views: DataFrame,
                        chunk: str | float = "1 minute") -> DataFrame:
    """Every served card request with the card of its movie as of its time. Ids
    without views up to then get the empty card."""
    return cards_at(views, card_requests(requests), chunk)


def serve_leaderboard_requests(requests: DataFrame, views: DataFrame, pairs: DataFrame,
                               k: int = 10, chunk: str | float = "1 minute",
                               stage=None) -> DataFrame:
    """Every served top-ten request answered with its list as of its time: views with
    ``ts <= T``, pairs with both times ``<= T``. Columns ``request_id, rank, _id, title,
    views, score`` (``views`` NULL for score lists and ``score`` NULL for view lists).

    ``stage``, when given, is called as ``stage(df, name)`` to materialise intermediate
    results that several lists read (the served requests, each metric's clock and states).
    """
    return answer_board_requests(board_requests(requests), views, pairs, k, chunk, stage)


def answer_board_requests(asks: DataFrame, views: DataFrame, pairs: DataFrame, k: int = 10,
                          chunk: str | float = "1 minute", stage=None) -> DataFrame:
    """Lists for asks ``(request_id, at, direction, metric)`` as of each ask's time."""
    from cinetally.operators import history as H

    keep = stage or (lambda df, name: df)
    asks = keep(asks, "board-asks")
    pairs = pairs.withColumn("paired", F.greatest("view_ts", "like_ts"))
    out = []
    for metric, events, time, states_of in (("views", views, "ts", H.view_count_states),
                                            ("score", pairs, "paired", H.mean_score_states)):
        mine = asks.where(F.col("metric") == metric)
        clock = keep(H.ask_clock(mine, events, time), f"{metric}-clock")
        mine = H.on_clock(mine, clock, "at").withColumn("at", F.col("_tick"))
        states = states_of(H.on_clock(events, clock, time), chunk, "_tick")
        states = keep(states.where(F.col("_b").isNull() | (F.col("_a") < F.col("_b"))),
                      f"{metric}-states")
        pieces = H.dyadic_pieces(states, mine.select(F.max("at")).scalar())
        for direction in ("best", "worst"):
            best = direction == "best"
            wanted = mine.where(F.col("direction") == direction)
            index = H.node_top_k(pieces, metric, best, k)
            ans = H.top_k_at(index, wanted, metric, best, k)
            other = "score" if metric == "views" else "views"
            kind = "double" if other == "score" else "long"
            out.append(ans.select("request_id", "rank", "_id", "title",
                                  F.lit(None).cast(kind).alias(other), metric)
                       .select("request_id", "rank", "_id", "title", "views", "score"))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


def render_board_answers(answers: DataFrame) -> DataFrame:
    """``request_id, json``: each answer as the list document the API returns (an
    array in rank order of ``{_id, title, views|score}``)."""
    items = F.sort_array(F.collect_list(F.struct("rank", "_id", "title", "views", "score")))
    docs = F.transform(items, lambda x: F.when(
        x["views"].isNotNull(),
        F.to_json(F.struct(x["_id"].alias("_id"), x["title"].alias("title"),
                           x["views"].alias("views")))).otherwise(
        F.to_json(F.struct(x["_id"].alias("_id"), x["title"].alias("title"),
                           x["score"].alias("score")))))
    return answers.groupBy("request_id").agg(
        F.concat(F.lit("["), F.array_join(docs, ","), F.lit("]")).alias("json"))


def list_documents(asks: DataFrame, answers: DataFrame) -> DataFrame:
    """``request_id, json`` for every served list request; a list without movies is ``[]``."""
    return asks.select("request_id").join(render_board_answers(answers), "request_id", "left").select(
        "request_id", F.coalesce("json", F.lit("[]")).alias("json"))


def render_card_answers(cards: DataFrame) -> DataFrame:
    """``request_id, json``: each answered card as the card document."""
    from cinetally.operators.encode import card_document

    return cards.select("request_id", card_document().alias("json"))


def answer_documents(routed: DataFrame, cards: DataFrame, lists: DataFrame) -> DataFrame:
    """``request_id, status, body`` for every routed request, from the answered cards and
    lists. A served list without movies is ``[]``; ``body`` is NULL unless the status is 200."""
    card = render_card_answers(cards).withColumnRenamed("json", "card")
    board = render_board_answers(lists).withColumnRenamed("json", "board")
    body = F.when(F.col("status") == 200, F.when(F.col("route") == "board", F.coalesce(
        "board", F.lit("[]"))).otherwise(F.col("card")))
    return (routed.join(card, "request_id", "left").join(board, "request_id", "left")
            .select("request_id", "status", body.alias("body")))


# Reference SQL (DuckDB): routing, and brute-force answers that rescan every view and
# pair up to each request's time.
PARSE_REQUESTS_SQL = r"""
SELECT request_id, route,
       CASE WHEN route = 'card' AND regexp_full_match(seg, '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(seg, '^[+]', '') AS INTEGER) END AS movie_id,
       CASE WHEN route = 'board' THEN direction END AS direction,
       CASE WHEN route = 'board' THEN metric END AS metric,
       CAST(CASE WHEN route IS NULL THEN 404
                 WHEN method <> 'GET' THEN 405
                 WHEN route = 'card' AND (NOT regexp_full_match(seg, '[+-]?[0-9]+')
                      OR TRY_CAST(regexp_replace(seg, '^[+]', '') AS INTEGER) IS NULL) THEN 500
                 WHEN route = 'board' AND metric NOT IN ('score', 'views') THEN 500
                 ELSE 200 END AS INTEGER) AS status
FROM (
  SELECT request_id, method,
         CASE WHEN regexp_full_match(path, '/movies/[^/]+') THEN 'card'
              WHEN regexp_full_match(path, '/stats/ten/(best|worst)/[^/]+') THEN 'board' END
           AS route,
         regexp_extract(path, '^/movies/([^/]+)$', 1) AS seg,
         regexp_extract(path, '^/stats/ten/(best|worst)/([^/]+)$', 1) AS direction,
         regexp_extract(path, '^/stats/ten/(best|worst)/([^/]+)$', 2) AS metric
  FROM api_requests
)
"""


def _serve_cards_sql(views_sql: str) -> str:
    c_us = "((epoch_us(a.at) + 999999) // 1000000 * 1000000)"
    parts = []
    for horizon, width in HORIZONS:
        for cat in CATEGORIES:
            cond = f"v.view_category = '{cat}'"
            if width:
                cond += (f" AND epoch_us(v.ts) >= {c_us} - {width * 1_000_000}"
                         f" AND epoch_us(v.ts) < {c_us}")
            parts.append(f'count(v.seq) FILTER (WHERE {cond}) AS "{horizon}_{cat}"')
    return f"""
SELECT request_id, _id, coalesce(title, '') AS title,
       past_start_only + past_half + past_full AS view_count,
       {", ".join('"' + c + '"' for c in COUNTER_COLUMNS)}
FROM (
  SELECT a.request_id, a._id,
         arg_max(v.title, struct_pack(t := v.ts, s := v.seq)) AS title,
         {", ".join(parts)}
  FROM (SELECT r.request_id, p.movie_id AS _id, r.ts AS at
        FROM api_requests r JOIN ({PARSE_REQUESTS_SQL}) p USING (request_id)
        WHERE p.route = 'card' AND p.status = 200) a
  LEFT JOIN ({views_sql}) v ON v._id = a._id AND v.ts <= a.at
  GROUP BY a.request_id, a._id
)
"""


def _serve_boards_sql(views_sql: str, pairs_sql: str) -> str:
    asks = f"""(SELECT r.request_id, r.ts AS at, p.direction, p.metric
        FROM api_requests r JOIN ({PARSE_REQUESTS_SQL}) p USING (request_id)
        WHERE p.route = 'board' AND p.status = 200)"""
    view_rows = f"""
      SELECT a.request_id, a.direction, v._id,
             arg_max(v.title, struct_pack(t := v.ts, s := v.seq)) AS title,
             count(*) AS views, CAST(NULL AS DOUBLE) AS score
      FROM {asks} a JOIN ({views_sql}) v ON v.ts <= a.at
      WHERE a.metric = 'views' GROUP BY a.request_id, a.direction, v._id"""
    score_rows = f"""
      SELECT a.request_id, a.direction, p._id,
             arg_max(p.title, struct_pack(t := p.view_ts, s := p.view_seq)) AS title,
             CAST(NULL AS BIGINT) AS views, sum(p.score) / count(*) AS score
      FROM {asks} a JOIN ({pairs_sql}) p ON p.view_ts <= a.at AND p.like_ts <= a.at
      WHERE a.metric = 'score' GROUP BY a.request_id, a.direction, p._id"""
    return f"""
SELECT request_id, rank, _id, title, views, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY
      CASE WHEN direction = 'best' THEN -coalesce(views, score) ELSE coalesce(views, score) END,
      CASE WHEN direction = 'best' THEN -_id ELSE _id END) AS INTEGER) AS rank
  FROM ({view_rows} UNION ALL {score_rows})
) WHERE rank <= 10
"""


SERVE_CARD_REQUESTS_SQL = _serve_cards_sql(_VIEWS)
SERVE_LEADERBOARD_REQUESTS_SQL = _serve_boards_sql(_VIEWS, PAIRS_SQL)

REQUESTED_CARD_IDS_SQL = f"""
SELECT movie_id AS _id FROM ({PARSE_REQUESTS_SQL}) WHERE route = 'card' AND status = 200
"""
