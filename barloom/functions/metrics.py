"""Evaluation metrics for a binary buy signal. Class 1 is the positive class; metrics are not averaged over classes."""

from barloom.functions.numeric import finite_or_null, is_finite, divide_or_zero

CONFUSION_COUNTS = {
    "tp": "count_if(prediction = 1 AND actual_signal = 1)",
    "fp": "count_if(prediction = 1 AND actual_signal = 0)",
    "fn": "count_if(prediction = 0 AND actual_signal = 1)",
    "tn": "count_if(prediction = 0 AND actual_signal = 0)",
}

# Metrics derived from the confusion matrix counts.
TOTAL = "(tp + fp + fn + tn)"
ACCURACY = divide_or_zero("tp + tn", TOTAL)
PRECISION = divide_or_zero("tp", "tp + fp")
RECALL = divide_or_zero("tp", "tp + fn")
F1 = divide_or_zero("2 * tp", "2 * tp + fp + fn")

# Live monitoring sums returns. Backtests compound them, which requires each return to be greater than -100%.
SUMMED_RETURNS = {
    "strategy_return": f"coalesce(sum(prediction * {finite_or_null('daily_return')}), 0D)",
    "buyhold_return": f"coalesce(sum({finite_or_null('daily_return')}), 0D)",
}
CAN_COMPOUND = f"({is_finite('daily_return')} AND daily_return > -1)"
