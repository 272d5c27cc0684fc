"""Training, storing, applying and inspecting churn models."""
