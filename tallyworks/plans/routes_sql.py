"""DuckDB SQL equivalents of the exact plans in :mod:`tallyworks.plans.routes`."""

_HUB = "'Dallas/Fort Worth, TX'"
_VIA = "'Las Vegas, NV'"
_END = "'New York, NY'"

_GRAPH_CTES = """
legs AS (
    SELECT fl_date, origin_city_name AS src, dest_city_name AS dst, origin_airport_id, dest_airport_id
    FROM flights WHERE origin_city_name IS NOT NULL AND dest_city_name IS NOT NULL
),
edges AS (
    SELECT src, dst, origin_airport_id, dest_airport_id,
           min(fl_date) AS first_date, max(fl_date) AS last_date, count(*) AS n_flights
    FROM legs GROUP BY ALL
),
kept AS (SELECT * FROM edges WHERE dst IN (SELECT src FROM edges)),
links AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
cities AS (SELECT src AS city FROM edges UNION SELECT dst FROM edges)"""

ROUTE_HISTORY = f"WITH {_GRAPH_CTES} SELECT * FROM edges"

ROUTE_EDGES = f"""
WITH {_GRAPH_CTES}
SELECT src, dst, origin_airport_id, dest_airport_id, n_flights, dst IN (SELECT src FROM edges) AS dst_is_vertex
FROM edges
"""

CITY_DEGREES = f"""
WITH {_GRAPH_CTES}
SELECT city, (SELECT count(*) FROM edges WHERE dst = city) AS in_degree,
       (SELECT count(*) FROM edges WHERE src = city) AS out_degree
FROM cities
"""

TWO_HOP_PATHS = f"""
WITH {_GRAPH_CTES}
SELECT a.src AS start_city, a.dst AS via_city, b.dst AS end_city, count(*) AS n_paths
FROM kept a JOIN kept b ON a.dst = b.src GROUP BY ALL
"""

PATHS_VIA_CITY = f"""
WITH {_GRAPH_CTES}
SELECT a.origin_airport_id AS start_airport_id, a.dest_airport_id AS via_arrival_airport_id,
       b.origin_airport_id AS via_departure_airport_id, b.dest_airport_id AS end_airport_id
FROM kept a JOIN kept b ON a.dst = b.src
WHERE a.src = {_HUB} AND a.dst = {_VIA} AND b.dst = {_END}
"""

ONE_STOP_REACH = f"""
WITH {_GRAPH_CTES},
added AS (
    SELECT a.src, b.dst FROM links a JOIN links b ON a.dst = b.src WHERE a.src <> b.dst
    EXCEPT SELECT src, dst FROM links
)
SELECT src AS city, count(*) AS n_direct,
       (SELECT count(*) FROM added WHERE added.src = links.src) AS n_one_stop
FROM links GROUP BY src
"""

THREE_LEG_ROUND_TRIPS = f"""
WITH {_GRAPH_CTES},
trips AS (
    SELECT a.src FROM links a JOIN links b ON a.dst = b.src JOIN links c ON b.dst = c.src AND c.dst = a.src
)
SELECT city, (SELECT count(*) FROM trips WHERE src = city) AS n_round_trips
FROM (SELECT src AS city FROM links UNION SELECT dst FROM links)
"""


def _build_pagerank_sql(group_expr: str) -> str:
    """Build a ``(graph, city, pagerank)`` query with one graph per ``group_expr`` value and ten unrolled iterations."""
    iteration_ctes = ",".join(f"""
ranks_{iteration + 1} AS MATERIALIZED (
    SELECT v.graph, v.city, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(sum(r.rank / a.out_degree), 0) AS rank
    FROM ranks_0 v
    LEFT JOIN arcs a ON a.graph = v.graph AND a.dst = v.city
    LEFT JOIN ranks_{iteration} r ON r.graph = a.graph AND r.city = a.src
    GROUP BY v.graph, v.city
)""" for iteration in range(10))
    return f"""
WITH {_GRAPH_CTES},
grouped AS (SELECT DISTINCT {group_expr} AS graph, src, dst, origin_airport_id, dest_airport_id FROM legs),
ranks_0 AS MATERIALIZED (SELECT DISTINCT graph, src AS city, 1::DOUBLE AS rank FROM grouped),
arcs AS MATERIALIZED (
    SELECT g.graph, src, dst, count(*) OVER (PARTITION BY g.graph, src) AS out_degree
    FROM grouped g JOIN ranks_0 v ON v.graph = g.graph AND v.city = g.dst
),{iteration_ctes}
SELECT graph, city, rank / avg(rank) OVER (PARTITION BY graph) AS pagerank FROM ranks_10
"""


CITY_PAGERANK = f"SELECT city, pagerank FROM ({_build_pagerank_sql('0')})"

_MONTH_EXPR = "strftime(fl_date, '%Y-%m')"
MONTHLY_PAGERANK = (
    f"SELECT graph AS month, city, pagerank FROM ({_build_pagerank_sql(_MONTH_EXPR)})"
)

ROUTE_GRAPH_REPORT = f"""
WITH {_GRAPH_CTES},
counts (section, city, n) AS (
    SELECT 'vertices', NULL, count(DISTINCT src) FROM edges
    UNION ALL SELECT 'edges', NULL, count(*) FROM edges
    UNION ALL SELECT 'routes_from', src, count(*) FROM edges WHERE src = {_HUB} GROUP BY src
    UNION ALL SELECT 'routes_to', dst, count(*) FROM edges WHERE dst = {_HUB} GROUP BY dst
    UNION ALL SELECT 'paths_via', NULL, count(*) FROM ({PATHS_VIA_CITY})
    UNION ALL (SELECT 'max_in_degree', dst, count(*) FROM edges GROUP BY dst ORDER BY 3 DESC, 2 LIMIT 1)
    UNION ALL (SELECT 'max_out_degree', src, count(*) FROM edges GROUP BY src ORDER BY 3 DESC, 2 LIMIT 1)
)
SELECT section, 1 AS rank, city, n, NULL::DOUBLE AS pagerank FROM counts
UNION ALL
SELECT 'pagerank', (row_number() OVER (ORDER BY round(pagerank, 10) DESC, city))::INT AS rank,
       city, NULL, pagerank
FROM ({CITY_PAGERANK})
QUALIFY rank <= 10
"""

SHORTEST_PATHS = f"""
WITH RECURSIVE {_GRAPH_CTES},
reached (city, n_legs, previous_city) USING KEY (city) AS (
    SELECT city, 0, NULL::VARCHAR FROM cities WHERE city = {_HUB}
    UNION ALL
    SELECT dst, min(n_legs) + 1, min(src) FROM reached JOIN links ON src = city
    WHERE dst NOT IN (SELECT city FROM recurring.reached) GROUP BY dst
)
SELECT city, n_legs AS legs, previous_city FROM cities LEFT JOIN reached USING (city)
"""

ROUTE_COMPONENTS = f"""
WITH RECURSIVE {_GRAPH_CTES},
both_ways AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
labels (city, component) USING KEY (city) AS (
    SELECT city, city FROM cities
    UNION ALL
    SELECT dst, min(changed.component)
    FROM labels changed JOIN both_ways ON src = changed.city JOIN recurring.labels known ON known.city = dst
    WHERE changed.component < known.component GROUP BY dst
)
SELECT city, component, count(*) OVER (PARTITION BY component) AS n_cities FROM labels
"""
