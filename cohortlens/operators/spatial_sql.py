"""Reference SQL (DuckDB dialect) for the zone lookup: a brute-force even-odd test.

Every distinct point is tested against every polygon edge (no grid), which states the rule
plainly: an edge counts when exactly one endpoint lies above the point's latitude and the
crossing lies at a larger longitude than the point.
"""

POINT_ZONES_CTE = """
polys AS (SELECT zone, polygon_id, any_value(rings) AS rings FROM timezone_polygons GROUP BY zone, polygon_id),
ring AS (SELECT zone, polygon_id, generate_subscripts(rings, 1) AS ri, unnest(rings) AS ring FROM polys),
vert AS (SELECT zone, polygon_id, ri, ring, unnest(range(1, len(ring) + 1)) AS i FROM ring),
edge AS (SELECT zone, polygon_id, ri, ring[i].lon AS x1, ring[i].lat AS y1,
                ring[(i % len(ring)) + 1].lon AS x2, ring[(i % len(ring)) + 1].lat AS y2 FROM vert),
pts AS (SELECT DISTINCT longitude AS lon, latitude AS lat FROM device_events
        WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
rc AS (SELECT p.lon, p.lat, e.zone, e.polygon_id, e.ri, count(*) AS c
       FROM pts p JOIN edge e ON ((e.y1 > p.lat) <> (e.y2 > p.lat))
        AND p.lon < e.x1 + (p.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
       GROUP BY ALL),
inpoly AS (SELECT lon, lat, zone FROM rc GROUP BY lon, lat, zone, polygon_id
           HAVING bool_or(ri = 1 AND c % 2 = 1) AND NOT bool_or(ri > 1 AND c % 2 = 1)),
point_zone AS (SELECT lon, lat, min(zone) AS zone FROM inpoly GROUP BY lon, lat)
"""

LOCATE_TIMEZONE = "WITH " + POINT_ZONES_CTE + """
SELECT p.lon AS longitude, p.lat AS latitude, z.zone AS timezone
FROM pts p LEFT JOIN point_zone z ON p.lon = z.lon AND p.lat = z.lat
"""
