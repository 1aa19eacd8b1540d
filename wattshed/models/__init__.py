"""Carbon intensity regression models: training, validation and run tracking."""
