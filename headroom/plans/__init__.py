"""Domain plans: limit history, default detection, exposure, diagnostics."""
