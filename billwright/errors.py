"""Exceptions for failures that an operator of the billing run can act on."""


class BillingError(Exception):
    """Base class for all Billwright errors."""


class SchemaError(BillingError):
    """A table does not match its declared schema or would have duplicate column names."""


class InputError(BillingError):
    """An input is missing or contains no usable data."""


class MalformedInvoiceError(BillingError):
    """A record, date or amount could not be parsed in strict mode."""


class UnbalancedTotalsError(BillingError):
    """Prepared totals do not reconcile with uploaded, refused, withheld and duplicate totals."""


class StageOrderError(BillingError):
    """A requested stage does not exist, has not finished or is stale."""
