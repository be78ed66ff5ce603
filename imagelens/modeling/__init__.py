"""The logistic-regression baseline: features, fitting, selection and shortcut probes."""
