"""Telemetry models: calibration, forecasting, risk scoring and segmentation."""
