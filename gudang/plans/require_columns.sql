-- Missing required headers of every upload request, in required order.
SELECT request_id, file_name, upload_type,
  CASE upload_type
    WHEN 'sales' THEN list_filter(['DATE', 'IDStore', 'Store Name', 'MainCategory', 'SubCategory', 'Product code', 'Product name', 'Brand name', 'InventoryStatus', 'TypeofOutput', 'Quantity_1', 'REVENUE'], lambda h: NOT COALESCE(list_contains(header, h), false))
    WHEN 'stock' THEN list_filter(['ID Store', 'Store Name', 'Main Category', 'Sub Category', 'ID Model', 'Product code', 'Product name', 'Inventory Status', 'Quantity_1', 'QUANTITYEX'], lambda h: NOT COALESCE(list_contains(header, h), false)) END AS missing,
  len(CASE upload_type
    WHEN 'sales' THEN list_filter(['DATE', 'IDStore', 'Store Name', 'MainCategory', 'SubCategory', 'Product code', 'Product name', 'Brand name', 'InventoryStatus', 'TypeofOutput', 'Quantity_1', 'REVENUE'], lambda h: NOT COALESCE(list_contains(header, h), false))
    WHEN 'stock' THEN list_filter(['ID Store', 'Store Name', 'Main Category', 'Sub Category', 'ID Model', 'Product code', 'Product name', 'Inventory Status', 'Quantity_1', 'QUANTITYEX'], lambda h: NOT COALESCE(list_contains(header, h), false)) END) = 0 AS ok
FROM upload_requests
