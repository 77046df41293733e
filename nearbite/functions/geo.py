"""Distance expressions on the WGS-84 ellipsoid and on a sphere, as JVM-side columns.

``geodesic_km`` solves the inverse geodesic problem with Vincenty's iteration
(Survey Review, 1975), written as one Spark ``aggregate`` over a fixed number
of steps. A converged step freezes, so extra steps cost a comparison each.
For nearly antipodal pairs, where that iteration fails, the starting azimuth
is found by bisection instead (the normalization follows Karney, J. Geodesy
2013), with the same series for longitude and length.
Coincident and equatorial pairs are guarded, because ANSI mode raises on a
zero divisor. Invalid coordinates (null, NaN, out of range) give null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)
# Smallest meridional radius of curvature (at the equator), in km: the
# tightest bound on how far latitude can move per km of geodesic.
MIN_MERIDIAN_RADIUS_KM = WGS84_A * (1 - WGS84_F) ** 2 / 1000.0
HALF_MERIDIAN_KM = 20003.931458623

HAVERSINE_RADIUS_KM = 6373.0

DEFAULT_ITERATIONS = 60
BISECTION_STEPS = 64
# Vincenty's iteration fails only for nearly antipodal points, all more than
# 19,900 km apart (19,910.9 km was the smallest in 20,000 sampled pairs near
# antipodes), so tests against radii below this bound never need the fallback.
ROBUST_ABOVE_KM = 19000.0
_TOLERANCE = 1e-12


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(float(c))


def valid_coordinates(lat, lon) -> Column:
    """True when (lat, lon) are finite degrees on the globe, inclusive bounds."""
    lat, lon = _col(lat), _col(lon)
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element ``transform``)."""
    return F.transform(F.array(value), body)[0]


def _guarded_div(num: Column, den: Column) -> Column:
    """``num / den``, or 0 when ``den`` is 0 (ANSI mode raises on a zero divisor)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num / F.when(den == 0, F.lit(1.0)).otherwise(den))


def geodesic_km(
    lat1, lon1, lat2, lon2, iterations: int = DEFAULT_ITERATIONS, robust: bool = True
) -> Column:
    """Ellipsoidal (WGS-84) distance in km between two points given in degrees.

    Null when a coordinate is invalid. Pairs where the iteration does not
    converge within ``iterations`` steps (nearly antipodal points) fall back
    to bisection on the starting azimuth; with ``robust=False`` they give null,
    which keeps plans small where only distances below ``ROBUST_ABOVE_KM``
    matter. Per-row constants
    live in the fold state and every intermediate is bound once, so the
    expression stays small whether the points are literals or columns.
    """
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    f = WGS84_F
    u1 = F.atan2((1 - f) * F.sin(F.radians(lat1)), F.cos(F.radians(lat1)))
    u2 = F.atan2((1 - f) * F.sin(F.radians(lat2)), F.cos(F.radians(lat2)))
    d = F.radians(lon2 - lon1)
    zero = F.lit(0.0)
    init = F.struct(
        F.sin(u1).alias("su1"),
        F.cos(u1).alias("cu1"),
        F.sin(u2).alias("su2"),
        F.cos(u2).alias("cu2"),
        F.atan2(F.sin(d), F.cos(d)).alias("big_l"),
        F.atan2(F.sin(d), F.cos(d)).alias("lam"),
        F.lit(False).alias("done"),
        zero.alias("sin_sigma"),
        zero.alias("cos_sigma"),
        zero.alias("sigma"),
        zero.alias("cos2_alpha"),
        zero.alias("cos_2sm"),
    )

    def iterate(acc: Column) -> Column:
        su1, cu1, su2, cu2 = acc["su1"], acc["cu1"], acc["su2"], acc["cu2"]
        lam = acc["lam"]

        def with_trig(sl: Column) -> Column:
            return _let(F.cos(lam), lambda cl: with_sigma(sl, cl))

        def with_sigma(sl: Column, cl: Column) -> Column:
            ss_expr = F.sqrt(F.pow(cu2 * sl, 2) + F.pow(cu1 * su2 - su1 * cu2 * cl, 2))
            return _let(
                ss_expr,
                lambda ss: _let(su1 * su2 + cu1 * cu2 * cl, lambda cs: with_alpha(sl, ss, cs)),
            )

        def with_alpha(sl: Column, ss: Column, cs: Column) -> Column:
            return _let(
                _guarded_div(cu1 * cu2 * sl, ss),
                lambda sa: _let(1 - sa * sa, lambda c2a: with_mid(ss, cs, sa, c2a)),
            )

        def with_mid(ss, cs, sa, c2a) -> Column:
            c2sm_expr = F.when(c2a == 0, F.lit(0.0)).otherwise(
                cs - _guarded_div(2 * su1 * su2, c2a)
            )
            return _let(c2sm_expr, lambda c2sm: finish_step(ss, cs, sa, c2a, c2sm))

        def finish_step(ss, cs, sa, c2a, c2sm) -> Column:
            sigma = F.atan2(ss, cs)
            c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
            new_lam = acc["big_l"] + (1 - c) * f * sa * (
                sigma + c * ss * (c2sm + c * cs * (-1 + 2 * c2sm * c2sm))
            )
            return _let(
                new_lam,
                lambda nl: F.struct(
                    su1.alias("su1"),
                    cu1.alias("cu1"),
                    su2.alias("su2"),
                    cu2.alias("cu2"),
                    acc["big_l"].alias("big_l"),
                    nl.alias("lam"),
                    (F.abs(nl - lam) < _TOLERANCE).alias("done"),
                    ss.alias("sin_sigma"),
                    cs.alias("cos_sigma"),
                    F.atan2(ss, cs).alias("sigma"),
                    c2a.alias("cos2_alpha"),
                    c2sm.alias("cos_2sm"),
                ),
            )

        return _let(F.sin(lam), with_trig)

    def merge(acc: Column, _i: Column) -> Column:
        return F.when(acc["done"], acc).otherwise(iterate(acc))

    def finish(acc: Column) -> Column:
        def with_b(u2sq: Column) -> Column:
            big_a = 1 + u2sq / 16384 * (4096 + u2sq * (-768 + u2sq * (320 - 175 * u2sq)))
            big_b = u2sq / 1024 * (256 + u2sq * (-128 + u2sq * (74 - 47 * u2sq)))
            return _let(big_b, lambda bb: metres(big_a, bb))

        def metres(big_a: Column, bb: Column) -> Column:
            s2, c2, cs = acc["sin_sigma"], acc["cos_2sm"], acc["cos_sigma"]
            delta = bb * s2 * (
                c2 + bb / 4 * (cs * (-1 + 2 * c2 * c2) - bb / 6 * c2 * (-3 + 4 * s2 * s2) * (-3 + 4 * c2 * c2))
            )
            return WGS84_B * big_a * (acc["sigma"] - delta) / 1000.0

        u2sq = acc["cos2_alpha"] * (WGS84_A**2 - WGS84_B**2) / WGS84_B**2
        return F.when(acc["done"], _let(u2sq, with_b))

    result = F.aggregate(F.sequence(F.lit(1), F.lit(int(iterations))), init, merge, finish)
    # Nearly antipodal pairs, where the iteration does not converge, are
    # solved by bisection on the starting azimuth instead.
    if robust:
        result = F.coalesce(result, _bisection_distance_km(lat1, lon1, lat2, lon2, BISECTION_STEPS))
    return F.when(
        valid_coordinates(lat1, lon1) & valid_coordinates(lat2, lon2), result
    ).cast("double")


def _bisection_distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, steps: int) -> Column:
    """Distance by bisection on the starting azimuth; converges for every pair.

    The points are first normalized (longitude difference in [0, pi], the
    point farther from the equator first, in the southern hemisphere); then
    the geodetic longitude reached on the geodesic through point 2's latitude
    grows monotonically with the starting azimuth, so bisection over [0, pi]
    finds the geodesic. Longitude and length use the same series as
    Vincenty's formulae.
    """
    f = WGS84_F
    u1 = F.atan2((1 - f) * F.sin(F.radians(lat1)), F.cos(F.radians(lat1)))
    u2 = F.atan2((1 - f) * F.sin(F.radians(lat2)), F.cos(F.radians(lat2)))
    d = F.radians(lon2 - lon1)
    big_l = F.abs(F.atan2(F.sin(d), F.cos(d)))
    swap = F.abs(u1) < F.abs(u2)
    ua = F.when(swap, u2).otherwise(u1)
    ub = F.when(swap, u1).otherwise(u2)
    flip = F.when(ua > 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    zero = F.lit(0.0)
    init = F.struct(
        F.sin(ua * flip).alias("sb1"),
        F.cos(ua * flip).alias("cb1"),
        F.sin(ub * flip).alias("sb2"),
        F.cos(ub * flip).alias("cb2"),
        big_l.alias("l"),
        zero.alias("lo"),
        F.lit(math.pi).alias("hi"),
        zero.alias("sig12"),
        zero.alias("c2sm"),
        zero.alias("c2a"),
    )

    def geometry(acc: Column, alpha: Column, body) -> Column:
        """Bind sigma12, omega12, cos(2 sigma_m), sin and cos^2 of alpha0 for ``alpha``."""
        sb1, cb1, sb2, cb2 = acc["sb1"], acc["cb1"], acc["sb2"], acc["cb2"]

        def with_alpha(sa1, ca1):
            salp0 = sa1 * cb1
            calp0 = F.sqrt(ca1 * ca1 + (sa1 * sb1) * (sa1 * sb1))
            diff = F.when(cb1 < -sb1, (cb2 - cb1) * (cb1 + cb2)).otherwise((sb1 - sb2) * (sb1 + sb2))
            ca2 = F.when(
                (cb2 != cb1) | (F.abs(sb2) != -sb1),
                F.sqrt(F.greatest(zero, (ca1 * cb1) * (ca1 * cb1) + diff)) / F.when(cb2 == 0, F.lit(1.0)).otherwise(cb2),
            ).otherwise(F.abs(ca1))
            return _let(
                F.array(salp0, calp0, ca2),
                lambda v: with_points(v[0], v[1], ca1, v[2]),
            )

        def with_points(salp0, calp0, ca1, ca2):
            def unit(y, x, fn):
                return _let(F.sqrt(y * y + x * x), lambda r: fn(F.when(r == 0, y).otherwise(y / r), F.when(r == 0, F.lit(1.0)).otherwise(x / r)))

            return unit(
                sb1, ca1 * cb1,
                lambda ss1, cs1: unit(
                    sb2, ca2 * cb2,
                    lambda ss2, cs2: unit(
                        salp0 * sb1, ca1 * cb1,
                        lambda so1, co1: unit(
                            salp0 * sb2, ca2 * cb2,
                            lambda so2, co2: body(
                                F.atan2(F.greatest(zero, cs1 * ss2 - ss1 * cs2), cs1 * cs2 + ss1 * ss2),
                                F.atan2(F.greatest(zero, co1 * so2 - so1 * co2), co1 * co2 + so1 * so2),
                                cs1 * cs2 - ss1 * ss2,
                                salp0,
                                calp0 * calp0,
                            ),
                        ),
                    ),
                ),
            )

        return _let(F.array(F.sin(alpha), F.cos(alpha)), lambda t: with_alpha(t[0], t[1]))

    def longitude(sig12, omg12, c2sm, salp0, c2a):
        c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        return omg12 - (1 - c) * f * salp0 * (
            sig12 + c * F.sin(sig12) * (c2sm + c * F.cos(sig12) * (-1 + 2 * c2sm * c2sm))
        )

    def merge(acc: Column, _i: Column) -> Column:
        mid = (acc["lo"] + acc["hi"]) / 2

        def decide(sig12, omg12, c2sm, salp0, c2a):
            below = longitude(sig12, omg12, c2sm, salp0, c2a) < acc["l"]
            # The geometry of the last midpoint is kept: after the final step
            # the azimuth interval is far below rounding, so it is the answer.
            return F.struct(
                acc["sb1"].alias("sb1"), acc["cb1"].alias("cb1"), acc["sb2"].alias("sb2"),
                acc["cb2"].alias("cb2"), acc["l"].alias("l"),
                F.when(below, mid).otherwise(acc["lo"]).alias("lo"),
                F.when(below, acc["hi"]).otherwise(mid).alias("hi"),
                sig12.alias("sig12"), c2sm.alias("c2sm"), c2a.alias("c2a"),
            )

        return geometry(acc, mid, decide)

    def finish(acc: Column) -> Column:
        sig12, c2sm, c2a = acc["sig12"], acc["c2sm"], acc["c2a"]
        u2sq = c2a * (WGS84_A**2 - WGS84_B**2) / WGS84_B**2
        big_a = 1 + u2sq / 16384 * (4096 + u2sq * (-768 + u2sq * (320 - 175 * u2sq)))
        bb = u2sq / 1024 * (256 + u2sq * (-128 + u2sq * (74 - 47 * u2sq)))
        s2, cs = F.sin(sig12), F.cos(sig12)
        delta = bb * s2 * (
            c2sm + bb / 4 * (cs * (-1 + 2 * c2sm * c2sm) - bb / 6 * c2sm * (-3 + 4 * s2 * s2) * (-3 + 4 * c2sm * c2sm))
        )
        return WGS84_B * big_a * (sig12 - delta) / 1000.0

    general = F.aggregate(F.sequence(F.lit(1), F.lit(int(steps))), init, merge, finish)
    # Both points on the equator: the equator itself is the geodesic while the
    # longitude difference is at most (1 - f) * pi.
    on_equator = (ua == 0) & (ub == 0) & (big_l <= (1 - f) * math.pi)
    return F.when(on_equator, WGS84_A * big_l / 1000.0).otherwise(general)


def geodesic_bisection_km(lat1, lon1, lat2, lon2, steps: int = 64) -> Column:
    """The ellipsoidal distance solved by azimuth bisection alone (null for invalid points)."""
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    return F.when(
        valid_coordinates(lat1, lon1) & valid_coordinates(lat2, lon2),
        _bisection_distance_km(lat1, lon1, lat2, lon2, steps),
    ).cast("double")


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = HAVERSINE_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere of ``radius_km``; null for invalid points."""
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    # Rounding can push h a hair above 1 for antipodal points.
    h = F.least(F.lit(1.0), h)
    dist = 2 * radius_km * F.asin(F.sqrt(h))
    return F.when(
        valid_coordinates(lat1, lon1) & valid_coordinates(lat2, lon2), dist
    ).cast("double")


def angular_reach_deg(radius_km: float) -> float:
    """Largest latitude change, in degrees, over a geodesic of ``radius_km``, padded.

    A 1% margin and 1 m absorb rounding, so a box built from it never removes
    a true match.
    """
    return math.degrees((radius_km * 1.01 + 0.001) / MIN_MERIDIAN_RADIUS_KM)


def bounding_box(lat0: float, lon0: float, radius_km: float) -> Column:
    """A conservative latitude/longitude box around a point, as a pushdown predicate.

    The predicate uses plain comparisons on the raw columns so Parquet can skip
    row groups. It wraps at the ±180° meridian and drops the longitude test
    when the circle reaches a pole.
    """
    reach = angular_reach_deg(radius_km)
    lat_lo, lat_hi = lat0 - reach, lat0 + reach
    lat = F.col("latitude")
    lon = F.col("longitude")
    pred = (lat >= max(lat_lo, -90.0)) & (lat <= min(lat_hi, 90.0))
    if lat_lo <= -90.0 or lat_hi >= 90.0:
        return pred
    span = longitude_span_deg(lat0, reach)
    if span >= 180.0:
        return pred
    lo, hi = lon0 - span, lon0 + span
    if lo < -180.0:
        lon_pred = (lon >= lo + 360.0) | (lon <= hi)
    elif hi > 180.0:
        lon_pred = (lon >= lo) | (lon <= hi - 360.0)
    else:
        lon_pred = (lon >= lo) & (lon <= hi)
    return pred & lon_pred


def longitude_span_deg(lat0: float, reach_deg: float) -> float:
    """Half-width in longitude of a spherical cap of ``reach_deg`` around latitude ``lat0``."""
    if abs(lat0) + reach_deg >= 90.0:
        return 180.0
    s = math.sin(math.radians(reach_deg)) / math.cos(math.radians(lat0))
    if s >= 1.0:
        return 180.0
    return min(180.0, math.degrees(math.asin(s)) * 1.01 + 1e-6)


def geodesic_sql(
    lat1: str, lon1: str, lat2: str, lon2: str, iterations: int = DEFAULT_ITERATIONS, robust: bool = True
) -> str:
    """The same ellipsoidal distance as a DuckDB SQL expression, for checking queries.

    The longitude on the auxiliary sphere is iterated with ``list_reduce``;
    where that does not converge (nearly antipodal pairs) the starting azimuth
    is found by bisection, as in ``geodesic_km``. Null for invalid coordinates.
    """
    f = repr(WGS84_F)
    a2, b2 = repr(WGS84_A**2), repr(WGS84_B**2)

    def red(lat: str) -> tuple[str, str]:
        u = f"atan2((1 - {f}) * sin(radians({lat})), cos(radians({lat})))"
        return f"sin({u})", f"cos({u})"

    su1, cu1 = red(lat1)
    su2, cu2 = red(lat2)
    big_l = f"atan2(sin(radians(({lon2}) - ({lon1}))), cos(radians(({lon2}) - ({lon1}))))"

    def parts(lam: str) -> dict[str, str]:
        sin_sigma = (
            f"sqrt(pow({cu2} * sin({lam}), 2) + pow({cu1} * {su2} - {su1} * {cu2} * cos({lam}), 2))"
        )
        cos_sigma = f"({su1} * {su2} + {cu1} * {cu2} * cos({lam}))"
        sigma = f"atan2({sin_sigma}, {cos_sigma})"
        sin_alpha = (
            f"(CASE WHEN {sin_sigma} = 0 THEN 0.0 ELSE {cu1} * {cu2} * sin({lam}) / {sin_sigma} END)"
        )
        cos2_alpha = f"(1 - {sin_alpha} * {sin_alpha})"
        cos_2sm = (
            f"(CASE WHEN {cos2_alpha} = 0 THEN 0.0 ELSE {cos_sigma} - 2 * {su1} * {su2} / {cos2_alpha} END)"
        )
        c = f"({f} / 16 * {cos2_alpha} * (4 + {f} * (4 - 3 * {cos2_alpha})))"
        new_lam = (
            f"({big_l} + (1 - {c}) * {f} * {sin_alpha} * ({sigma} + {c} * {sin_sigma} * "
            f"({cos_2sm} + {c} * {cos_sigma} * (-1 + 2 * {cos_2sm} * {cos_2sm}))))"
        )
        return dict(
            sin_sigma=sin_sigma, cos_sigma=cos_sigma, sigma=sigma,
            cos2_alpha=cos2_alpha, cos_2sm=cos_2sm, new_lam=new_lam,
        )

    step = parts("lam")["new_lam"]
    lam_final = (
        f"list_reduce(list_value(({big_l})::DOUBLE) || list_transform(range({int(iterations)}), "
        f"lambda i: 0.0::DOUBLE), lambda lam, x: {step})"
    )
    p = parts("lamf")
    u2 = f"({p['cos2_alpha']} * ({a2} - {b2}) / {b2})"
    big_a = f"(1 + {u2} / 16384 * (4096 + {u2} * (-768 + {u2} * (320 - 175 * {u2}))))"
    big_b = f"({u2} / 1024 * (256 + {u2} * (-128 + {u2} * (74 - 47 * {u2}))))"
    s, c2, cs = p["sin_sigma"], p["cos_2sm"], p["cos_sigma"]
    delta = (
        f"({big_b} * {s} * ({c2} + {big_b} / 4 * ({cs} * (-1 + 2 * {c2} * {c2}) - "
        f"{big_b} / 6 * {c2} * (-3 + 4 * {s} * {s}) * (-3 + 4 * {c2} * {c2}))))"
    )
    dist = f"({repr(WGS84_B)} * {big_a} * ({p['sigma']} - {delta}) / 1000.0)"
    converged = f"abs({parts('lamf')['new_lam']} - lamf) < 1e-9"

    def valid(la: str, lo: str) -> str:
        return (
            f"({la} IS NOT NULL AND {lo} IS NOT NULL AND NOT isnan({la}) AND NOT isnan({lo}) "
            f"AND {la} BETWEEN -90 AND 90 AND {lo} BETWEEN -180 AND 180)"
        )

    body = f"(SELECT CASE WHEN {converged} THEN {dist} END FROM (SELECT {lam_final} AS lamf))"
    if robust:
        body = f"coalesce({body}, {_bisection_sql(lat1, lon1, lat2, lon2)})"
    return f"(CASE WHEN {valid(lat1, lon1)} AND {valid(lat2, lon2)} THEN {body} END)"


def _bisection_sql(lat1: str, lon1: str, lat2: str, lon2: str, steps: int = BISECTION_STEPS) -> str:
    """The azimuth-bisection distance as a DuckDB SQL expression (same steps as the column)."""
    f = repr(WGS84_F)
    a2, b2 = repr(WGS84_A**2), repr(WGS84_B**2)

    def red(lat: str) -> str:
        return f"atan2((1 - {f}) * sin(radians({lat})), cos(radians({lat})))"

    u1, u2 = red(lat1), red(lat2)
    big_l = f"abs(atan2(sin(radians(({lon2}) - ({lon1}))), cos(radians(({lon2}) - ({lon1})))))"

    def geometry(alpha: str) -> dict[str, str]:
        sa1, ca1 = f"sin({alpha})", f"cos({alpha})"
        salp0 = f"({sa1} * n.cb1)"
        calp0 = f"sqrt(pow({ca1}, 2) + pow({sa1} * n.sb1, 2))"
        diff = "(CASE WHEN n.cb1 < -n.sb1 THEN (n.cb2 - n.cb1) * (n.cb1 + n.cb2) ELSE (n.sb1 - n.sb2) * (n.sb1 + n.sb2) END)"
        ca2 = (
            f"(CASE WHEN n.cb2 <> n.cb1 OR abs(n.sb2) <> -n.sb1 THEN "
            f"sqrt(greatest(0.0, pow({ca1} * n.cb1, 2) + {diff})) / (CASE WHEN n.cb2 = 0 THEN 1.0 ELSE n.cb2 END) "
            f"ELSE abs({ca1}) END)"
        )

        def unit(y: str, x: str) -> tuple[str, str]:
            r = f"sqrt(pow({y}, 2) + pow({x}, 2))"
            return (
                f"(CASE WHEN {r} = 0 THEN {y} ELSE ({y}) / {r} END)",
                f"(CASE WHEN {r} = 0 THEN 1.0 ELSE ({x}) / {r} END)",
            )

        ss1, cs1 = unit("n.sb1", f"{ca1} * n.cb1")
        ss2, cs2 = unit("n.sb2", f"{ca2} * n.cb2")
        so1, co1 = unit(f"{salp0} * n.sb1", f"{ca1} * n.cb1")
        so2, co2 = unit(f"{salp0} * n.sb2", f"{ca2} * n.cb2")
        return dict(
            sig12=f"atan2(greatest(0.0, {cs1} * {ss2} - {ss1} * {cs2}), {cs1} * {cs2} + {ss1} * {ss2})",
            omg12=f"atan2(greatest(0.0, {co1} * {so2} - {so1} * {co2}), {co1} * {co2} + {so1} * {so2})",
            c2sm=f"({cs1} * {cs2} - {ss1} * {ss2})",
            salp0=salp0,
            c2a=f"pow({calp0}, 2)",
        )

    mid = "((acc.lo + acc.hi) / 2)"
    g = geometry(mid)
    c = f"({f} / 16 * {g['c2a']} * (4 + {f} * (4 - 3 * {g['c2a']})))"
    lam = (
        f"({g['omg12']} - (1 - {c}) * {f} * {g['salp0']} * ({g['sig12']} + {c} * sin({g['sig12']}) * "
        f"({g['c2sm']} + {c} * cos({g['sig12']}) * (-1 + 2 * pow({g['c2sm']}, 2)))))"
    )
    below = f"({lam} < n.l)"
    step = f"{{'lo': CASE WHEN {below} THEN {mid} ELSE acc.lo END, 'hi': CASE WHEN {below} THEN acc.hi ELSE {mid} END}}"
    final = (
        f"list_reduce(list_value({{'lo': 0.0::DOUBLE, 'hi': pi()}}) || list_transform(range({int(steps)}), "
        f"lambda i: {{'lo': 0.0::DOUBLE, 'hi': 0.0::DOUBLE}}), lambda acc, x: {step})"
    )
    h = geometry("((b.lo + b.hi) / 2)")
    u2sq = f"({h['c2a']} * ({a2} - {b2}) / {b2})"
    big_a = f"(1 + {u2sq} / 16384 * (4096 + {u2sq} * (-768 + {u2sq} * (320 - 175 * {u2sq}))))"
    big_b = f"({u2sq} / 1024 * (256 + {u2sq} * (-128 + {u2sq} * (74 - 47 * {u2sq}))))"
    sg, cm = h["sig12"], h["c2sm"]
    delta = (
        f"({big_b} * sin({sg}) * ({cm} + {big_b} / 4 * (cos({sg}) * (-1 + 2 * pow({cm}, 2)) - "
        f"{big_b} / 6 * {cm} * (-3 + 4 * pow(sin({sg}), 2)) * (-3 + 4 * pow({cm}, 2)))))"
    )
    general = f"({repr(WGS84_B)} * {big_a} * ({sg} - {delta}) / 1000.0)"
    equator = f"(n.ua = 0 AND n.ub = 0 AND n.l <= {(1 - WGS84_F) * math.pi!r})"
    normalized = (
        f"(SELECT q.*, sin(q.ua * q.flip) AS sb1, cos(q.ua * q.flip) AS cb1, "
        f"sin(q.ub * q.flip) AS sb2, cos(q.ub * q.flip) AS cb2 FROM (SELECT p.*, "
        f"CASE WHEN p.ua > 0 THEN -1.0 ELSE 1.0 END AS flip FROM (SELECT "
        f"CASE WHEN abs({u1}) < abs({u2}) THEN {u2} ELSE {u1} END AS ua, "
        f"CASE WHEN abs({u1}) < abs({u2}) THEN {u1} ELSE {u2} END AS ub, {big_l} AS l) p) q)"
    )
    return (
        f"(SELECT CASE WHEN {equator} THEN {repr(WGS84_A)} * n.l / 1000.0 ELSE "
        f"(SELECT {general} FROM (SELECT r.v.lo AS lo, r.v.hi AS hi FROM (SELECT {final} AS v) r) b) END "
        f"FROM {normalized} n)"
    )


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str, radius_km: float = HAVERSINE_RADIUS_KM) -> str:
    """The spherical distance as a DuckDB SQL expression, for checking queries."""
    h = (
        f"least(1.0, pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
        f"cos(radians({lat2})) * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2))"
    )
    valid = (
        f"({lat2} IS NOT NULL AND {lon2} IS NOT NULL AND NOT isnan({lat2}) AND NOT isnan({lon2}) "
        f"AND {lat2} BETWEEN -90 AND 90 AND {lon2} BETWEEN -180 AND 180)"
    )
    return f"(CASE WHEN {valid} THEN 2 * {radius_km!r} * asin(sqrt({h})) END)"
