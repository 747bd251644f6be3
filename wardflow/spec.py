"""Constants of the monitoring domain, kept together so every operator agrees on them.

Nothing here touches Spark; the operators turn these tables into column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

# The six vitals, in the column order of a window row.
VITALS: tuple[str, ...] = (
    "heart_rate",
    "spo2",
    "blood_pressure_sys",
    "blood_pressure_dia",
    "temperature",
    "resp_rate",
)

# Expected unit of each vital (temperature uses the degree sign U+00B0).
UNITS: dict[str, str] = {
    "heart_rate": "bpm",
    "spo2": "%",
    "blood_pressure_sys": "mmHg",
    "blood_pressure_dia": "mmHg",
    "temperature": "°C",
    "resp_rate": "breaths/min",
}

# Inclusive physiological range of each vital: (low, high).
RANGES: dict[str, tuple[float, float]] = {
    "heart_rate": (30.0, 200.0),
    "spo2": (70.0, 100.0),
    "blood_pressure_sys": (60.0, 250.0),
    "blood_pressure_dia": (40.0, 150.0),
    "temperature": (34.0, 42.0),
    "resp_rate": (5.0, 45.0),
}

# Age baselines: mean = intercept + slope * (age / 60), and a fixed standard deviation.
# (intercept, slope, std) per vital.
BASELINES: dict[str, tuple[float, float, float]] = {
    "heart_rate": (70.0, 10.0, 5.0),
    "spo2": (97.0, -1.5, 1.0),
    "blood_pressure_sys": (110.0, 15.0, 8.0),
    "blood_pressure_dia": (70.0, 8.0, 5.0),
    "temperature": (37.0, 0.0, 0.3),
    "resp_rate": (14.0, 2.0, 2.0),
}

# Keys of the features JSON stored with a score, by vital. The two pressures are renamed.
FEATURE_KEYS: dict[str, str] = {
    "heart_rate": "heart_rate",
    "spo2": "spo2",
    "blood_pressure_sys": "bp_sys",
    "blood_pressure_dia": "bp_dia",
    "temperature": "temperature",
    "resp_rate": "resp_rate",
}


@dataclass(frozen=True)
class Bands:
    """Early-warning points of one vital.

    ``bounds`` lists (inclusive upper bound, points); the first bound the value does not exceed
    wins, and ``above`` applies past the last bound. A missing value scores 0.
    """

    vital: str
    component: str
    bounds: tuple[tuple[float, int], ...]
    above: int


# Early-warning score bands of the five scored vitals (diastolic pressure is not scored).
SCORE_BANDS: tuple[Bands, ...] = (
    Bands("heart_rate", "hr_score", ((40.0, 3), (50.0, 1), (90.0, 0), (110.0, 1), (130.0, 2)), 3),
    Bands("spo2", "spo2_score", ((91.0, 3), (93.0, 2), (95.0, 1)), 0),
    Bands("blood_pressure_sys", "bp_score", ((90.0, 3), (100.0, 2), (110.0, 1), (219.0, 0)), 3),
    Bands("temperature", "temp_score", ((35.0, 3), (36.0, 1), (38.0, 0), (39.0, 1)), 2),
    Bands("resp_rate", "resp_score", ((8.0, 3), (11.0, 1), (20.0, 0), (24.0, 2)), 3),
)

SCORED_VITALS: tuple[str, ...] = tuple(b.vital for b in SCORE_BANDS)
COMPONENTS: tuple[str, ...] = tuple(b.component for b in SCORE_BANDS)

# Risk level by total score: (lowest total, level), highest first.
RISK_LEVELS: tuple[tuple[int, str], ...] = ((12, "CRITICAL"), (7, "HIGH"), (5, "MEDIUM"), (0, "LOW"))

ALERT_THRESHOLD = 5  # a total at or above this raises an alert
CRITICAL_THRESHOLD = 12  # a total at or above this makes the alert CRITICAL
ALERT_TYPE = "THRESHOLD_BREACH"
SILENCE_ALERT_TYPE = "MONITOR_SILENT"

WINDOW = "5 minutes"
WINDOW_SECONDS = 300
WATERMARK = "1 minute"
TOPIC_PREFIX = "vitals."
TOPICS: tuple[str, ...] = tuple(TOPIC_PREFIX + v for v in VITALS)

# Largest absolute reading accepted by the decoder.
MAX_ABS_VALUE = 1e9

# Declared column limits of the relational tables (Unicode characters).
PATIENT_ID_MAX = 20
NAME_MAX = 100
GENDER_MAX = 10
WARD_MAX = 50
VITAL_TYPE_MAX = 30
UNIT_MAX = 20
RISK_LEVEL_MAX = 20
ALERT_TYPE_MAX = 30
SEVERITY_MAX = 20
