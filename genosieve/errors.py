"""Exceptions raised to fail a job rather than return unreliable results."""


class InputError(ValueError):
    """A required input is missing or does not match the expected format or schema."""


class SettingsError(ValueError):
    """A threshold or option has an invalid value."""


class ConvergenceError(RuntimeError):
    """An iterative fit did not converge to the required tolerance."""
