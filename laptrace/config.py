"""Thresholds and parameters shared by the operators, in one frozen place."""

from __future__ import annotations

from dataclasses import dataclass

# Standard gravity, used to express accelerations in g.
GRAVITY = 9.81
# Full pedal travel and full steering lock as the feed encodes them.
PEDAL_MAX = 255.0
STEER_MAX = 127.0
# Metres per second to kilometres per hour.
MS_TO_KMH = 3.6


@dataclass(frozen=True)
class Thresholds:
    """Rule thresholds used by the section label, safety events and reports."""

    # Track-section rule, first match wins.
    section_brake: float = 0.10
    section_lat_g: float = 0.5
    section_throttle: float = 0.60
    # Wheel lock: brake above this share and wheel spin index below lock_spin.
    lock_brake: float = 0.3
    lock_spin: float = -0.05
    # Wheel spin event and oversteer event.
    spin_event: float = 0.05
    oversteer_event: float = -0.01
    # Lap-level shares on normalised pedals.
    full_throttle: float = 0.95
    braking: float = 0.10
    coasting: float = 0.05
    # Speed delta clip in km/h per second.
    speed_delta_limit: float = 500.0


@dataclass(frozen=True)
class CornerParams:
    """Valley detection and corner window sizes, in racing rows and km/h."""

    distance: int = 60
    prominence: float = 10.0
    half_width: int = 60
    # corner_id = lap_number * id_base + corner_num
    id_base: int = 100


DEFAULT_THRESHOLDS = Thresholds()
DEFAULT_CORNERS = CornerParams()
# Trailing rolling window length, in rows, and the number of lap-distance bins
# used by the best-lap reference profile (`reference_profile`).
ROLLING_WINDOW = 120
DISTANCE_BINS = 200
