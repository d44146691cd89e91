"""Constants and defaults shared by all of the study's jobs."""

AXES = ("x", "y", "z")

# Statistics computed per axis for each window, in feature table column order.
STATISTICS = (
    "mean",
    "std",
    "var",
    "median",
    "min",
    "max",
    "range",
    "skew",
    "kurtosis",
    "dominant_freq",
    "spectral_energy",
)
FEATURES = tuple(f"{axis}_{statistic}" for axis in AXES for statistic in STATISTICS)

# Class names for labels 0 and 1, and the alcohol threshold at or above which the label is 1.
CLASS_NAMES = ("Sober", "Intoxicated")
ALCOHOL_LIMIT = 0.08

# File suffixes for bracelet readings, per-participant cleaned and labelled samples, and current models.
READING_FILE_SUFFIX = "_clean_TAC.csv"
SAMPLE_FILE_SUFFIX = "_sorted.csv"
ALIGNED_FILE_SUFFIX = "_aligned.csv"
MODEL_FILE_SUFFIX = ".pkl"

WINDOW_SECONDS = 10
MIN_WINDOW_SAMPLES = 2

SEED = 42
TEST_FRACTION = 0.2
N_FOLDS = 5
EARLY_STOPPING_PATIENCE = 50
