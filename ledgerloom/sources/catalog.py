"""Landing tables known to the warehouse: their names and declared schemas.

Every landing table holds one row per landed *version* of a source record.
All share the head columns ``id``, ``bcCompanyId``, ``bcCompanyName``, the
source clock ``lastModifiedDateTime`` and the three load stamps
``_environment``, ``_loadedAt`` and ``_runNumber``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Declared landing schemas, as Spark DDL (decimals are decimal(38,20), stamps
# are timestamps without a zone holding UTC values).
SCHEMA_DDL: dict[str, str] = {
    "gl_entries": (
        "id string, bcCompanyId string, bcCompanyName string, entryNumber bigint, postingDate date,"
        "documentNumber string, documentType string, externalDocumentNumber string, transactionNumber bigint,"
        "sourceCode string, sourceType string, sourceNumber string, accountId string, accountNumber string,"
        "description string, debitAmount decimal(38,20), creditAmount decimal(38,20), amount decimal(38,20),"
        "additionalCurrencyDebitAmount decimal(38,20), additionalCurrencyCreditAmount decimal(38,20),"
        "integrationId string, dimensionSetId bigint, lastModifiedDateTime timestamp_ntz, _environment string,"
        "_loadedAt timestamp_ntz, _runNumber string"
    ),
    "gl_accounts": (
        "id string, bcCompanyId string, bcCompanyName string, number string, displayName string, category string,"
        "subCategory string, accountType string, incomeBalance string, indentation int, totaling string,"
        "accountNumber2 string, directPosting boolean, blocked boolean, netChange decimal(38,20),"
        "lastModifiedDateTime timestamp_ntz, _environment string, _loadedAt timestamp_ntz, _runNumber string"
    ),
    "fiscal_periods": (
        "id string, bcCompanyId string, bcCompanyName string, startingDate date, endingDate date, name string,"
        "fiscalYear int, fiscalYearStartingDate date, fiscalYearEndingDate date, periodNumber int,"
        "newFiscalYear boolean, closed boolean, dateLocked boolean, lastModifiedDateTime timestamp_ntz,"
        "_environment string, _loadedAt timestamp_ntz, _runNumber string"
    ),
    "dimension_set_entries": (
        "id string, bcCompanyId string, bcCompanyName string, dimensionSetId bigint, dimensionCode string,"
        "dimensionName string, dimensionValueCode string, dimensionValueName string, globalDimensionNumber int,"
        "dimensionValueId int, lastModifiedDateTime timestamp_ntz, _environment string, _loadedAt timestamp_ntz,"
        "_runNumber string"
    ),
    "customer_master": (
        "id string, bcCompanyId string, bcCompanyName string, number string, displayName string,"
        "countryRegionCode string, salespersonCode string, paymentTermsCode string, customerPostingGroup string,"
        "currencyCode string, creditLimit decimal(38,20), blocked string, email string, phoneNumber string,"
        "lastModifiedDateTime timestamp_ntz, _environment string, _loadedAt timestamp_ntz, _runNumber string"
    ),
    "cust_ledger_entries": (
        "id string, bcCompanyId string, bcCompanyName string, entryNumber bigint, customerNumber string,"
        "customerName string, postingDate date, documentDate date, dueDate date, documentType string,"
        "documentNumber string, externalDocumentNumber string, description string, currencyCode string,"
        "amount decimal(38,20), amountLcy decimal(38,20), remainingAmount decimal(38,20),"
        "remainingAmountLcy decimal(38,20), originalAmount decimal(38,20), originalAmountLcy decimal(38,20),"
        "debitAmount decimal(38,20), creditAmount decimal(38,20), debitAmountLcy decimal(38,20),"
        "creditAmountLcy decimal(38,20), open boolean, positive boolean, closedByEntryNumber bigint,"
        "closedAtDate date, closedByAmount decimal(38,20), onHold string, appliesToDocumentType string,"
        "appliesToDocumentNumber string, salespersonCode string, customerPostingGroup string,"
        "paymentMethodCode string, transactionNumber bigint, sourceCode string, reversed boolean,"
        "dimensionSetId bigint, lastModifiedDateTime timestamp_ntz, _environment string, _loadedAt timestamp_ntz,"
        "_runNumber string"
    ),
    "detailed_cust_ledger_entries": (
        "id string, bcCompanyId string, bcCompanyName string, entryNumber bigint, custLedgerEntryNumber bigint,"
        "entryType string, postingDate date, documentType string, documentNumber string, customerNumber string,"
        "currencyCode string, amount decimal(38,20), amountLcy decimal(38,20), debitAmount decimal(38,20),"
        "creditAmount decimal(38,20), debitAmountLcy decimal(38,20), creditAmountLcy decimal(38,20),"
        "appliedCustLedgerEntryNumber bigint, applicationNumber bigint, unapplied boolean,"
        "unappliedByEntryNumber bigint, initialEntryDueDate date, initialDocumentType string,"
        "ledgerEntryAmount boolean, postingGroup string, transactionNumber bigint, sourceCode string,"
        "lastModifiedDateTime timestamp_ntz, _environment string, _loadedAt timestamp_ntz, _runNumber string"
    ),
    "sales_orders": (
        "id string, bcCompanyId string, bcCompanyName string, number string, integrationId string,"
        "externalDocumentNumber string, workDescription string, customerNumber string, customerName string,"
        "orderDate date, postingDate date, documentDate date, dueDate date, requestedDeliveryDate date,"
        "promisedDeliveryDate date, currencyCode string, salespersonCode string, locationCode string,"
        "dimensionSetId bigint, status string, fullyShipped boolean, totalAmountExcludingTax decimal(38,20),"
        "totalTaxAmount decimal(38,20), totalAmountIncludingTax decimal(38,20), lastModifiedDateTime timestamp_ntz,"
        "_environment string, _loadedAt timestamp_ntz, _runNumber string"
    ),
    "document_events": (
        "id string, bcCompanyId string, bcCompanyName string, sequence bigint, eventType string,"
        "occurredAt timestamp_ntz, initiatedBy string, documentType string, documentNumber string, documentId string,"
        "integrationId string, sourceDocumentNumber string, sourceIntegrationId string, resultDocumentNumber string,"
        "detail string, webClientUrl string, lastModifiedDateTime timestamp_ntz, _environment string,"
        "_loadedAt timestamp_ntz, _runNumber string"
    ),
    "posted_sales_invoices": (
        "id string, bcCompanyId string, bcCompanyName string, number string, integrationId string,"
        "orderNumber string, postingDate date, documentDate date, dueDate date, externalDocumentNumber string,"
        "yourReference string, workDescription string, sellToCustomerNumber string, sellToCustomerName string,"
        "billToCustomerNumber string, billToName string, currencyCode string, amount decimal(38,20),"
        "amountIncludingTax decimal(38,20), pricesIncludingTax boolean, paymentTermsCode string,"
        "paymentMethodCode string, salespersonCode string, locationCode string, dimensionSetId bigint,"
        "lastModifiedDateTime timestamp_ntz, _environment string, _loadedAt timestamp_ntz, _runNumber string"
    ),
    "posted_sales_invoice_lines": (
        "id string, bcCompanyId string, bcCompanyName string, dimensionSetId bigint, documentNumber string,"
        "lineNumber int, integrationId string, type string, itemNumber string, itemReferenceNumber string,"
        "description string, description2 string, quantity decimal(38,20), unitOfMeasureCode string,"
        "variantCode string, locationCode string, unitPrice decimal(38,20), lineDiscountPercent decimal(38,20),"
        "lineDiscountAmount decimal(38,20), lineAmount decimal(38,20), amountIncludingTax decimal(38,20),"
        "shipmentNumber string, lastModifiedDateTime timestamp_ntz, _environment string, _loadedAt timestamp_ntz,"
        "_runNumber string"
    ),
    "value_entries": (
        "id string, bcCompanyId string, bcCompanyName string, entryNumber bigint, itemLedgerEntryNumber bigint,"
        "itemNumber string, variantCode string, postingDate date, valuationDate date, documentDate date,"
        "entryType string, itemLedgerEntryType string, documentType string, documentNumber string,"
        "documentLineNumber int, externalDocumentNumber string, description string, locationCode string,"
        "valuedQuantity decimal(38,20), invoicedQuantity decimal(38,20), itemLedgerEntryQuantity decimal(38,20),"
        "costPerUnit decimal(38,20), costAmountActual decimal(38,20), costAmountExpected decimal(38,20),"
        "costAmountNonInvtbl decimal(38,20), costPostedToGl decimal(38,20), expectedCostPostedToGl decimal(38,20),"
        "salesAmountActual decimal(38,20), salesAmountExpected decimal(38,20), purchaseAmountActual decimal(38,20),"
        "purchaseAmountExpected decimal(38,20), discountAmount decimal(38,20), expectedCost boolean,"
        "inventoriable boolean, adjustment boolean, varianceType string, inventoryPostingGroup string,"
        "sourceType string, sourceNumber string, salespersonPurchaserCode string, genBusPostingGroup string,"
        "genProdPostingGroup string, itemChargeNumber string, orderType string, orderNumber string,"
        "sourceCode string, dimensionSetId bigint, lastModifiedDateTime timestamp_ntz, _environment string,"
        "_loadedAt timestamp_ntz, _runNumber string"
    ),
}

LANDING_TABLES: tuple[str, ...] = tuple(SCHEMA_DDL)

# Purchasing tables, read with the schema of their files.
PURCHASING_TABLES = ("master_records", "vendor_ledger_entries", "posted_purchase_documents", "posted_purchase_lines")

# Name of each table's entity set in the source API, used where findings
# name the set (data-quality checks) rather than the landing table.
ENTITY_SET = {
    "gl_entries": "generalLedgerEntries",
    "gl_accounts": "glAccounts",
    "fiscal_periods": "fiscalPeriods",
    "dimension_set_entries": "dimensionSetEntries",
    "customer_master": "customers",
    "cust_ledger_entries": "custLedgerEntries",
    "detailed_cust_ledger_entries": "detailedCustLedgerEntries",
    "sales_orders": "salesOrders",
    "document_events": "documentEvents",
    "posted_sales_invoices": "postedSalesInvoices",
    "posted_sales_invoice_lines": "postedSalesInvoiceLines",
    "value_entries": "valueEntries",
}

# Tables whose rows carry a dimensionSetId pointing into dimension_set_entries.
DIMENSIONED_TABLES = (
    "gl_entries",
    "cust_ledger_entries",
    "sales_orders",
    "posted_sales_invoices",
    "posted_sales_invoice_lines",
    "value_entries",
)

LOAD_STAMPS = ("_environment", "_loadedAt", "_runNumber")
CURRENT_STATE_COLUMNS = ("_firstLoadedAt", "_rowState", "_exitedAt", "_exitRef")

_SCHEMAS: dict[str, StructType] = {}


def schema(table: str) -> StructType:
    """The declared StructType of a landing table."""
    if table not in _SCHEMAS:
        _SCHEMAS[table] = StructType.fromDDL(SCHEMA_DDL[table])
    return _SCHEMAS[table]


def columns(table: str) -> list[str]:
    return [f.name for f in schema(table).fields]
