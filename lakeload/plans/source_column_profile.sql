-- Exact row, null and distinct counts of every column of the eight source tables.
SELECT 'dim_source' AS table_name, 'SourceSK' AS column_name, count(*) AS row_count, count(*) - count(SourceSK) AS null_count, count(DISTINCT SourceSK) AS distinct_count FROM dim_source
UNION ALL
SELECT 'dim_source' AS table_name, 'SourceName' AS column_name, count(*) AS row_count, count(*) - count(SourceName) AS null_count, count(DISTINCT SourceName) AS distinct_count FROM dim_source
UNION ALL
SELECT 'dim_source' AS table_name, 'SourceSystemCode' AS column_name, count(*) AS row_count, count(*) - count(SourceSystemCode) AS null_count, count(DISTINCT SourceSystemCode) AS distinct_count FROM dim_source
UNION ALL
SELECT 'dim_source' AS table_name, 'IsActive' AS column_name, count(*) AS row_count, count(*) - count(IsActive) AS null_count, count(DISTINCT IsActive) AS distinct_count FROM dim_source
UNION ALL
SELECT 'dim_source' AS table_name, 'maxrowversion' AS column_name, count(*) AS row_count, count(*) - count(maxrowversion) AS null_count, count(DISTINCT maxrowversion) AS distinct_count FROM dim_source
UNION ALL
SELECT 'dim_source' AS table_name, 'ETLModifiedDate' AS column_name, count(*) AS row_count, count(*) - count(ETLModifiedDate) AS null_count, count(DISTINCT ETLModifiedDate) AS distinct_count FROM dim_source
UNION ALL
SELECT 'dim_email_address' AS table_name, 'EmailAddressSK' AS column_name, count(*) AS row_count, count(*) - count(EmailAddressSK) AS null_count, count(DISTINCT EmailAddressSK) AS distinct_count FROM dim_email_address
UNION ALL
SELECT 'dim_email_address' AS table_name, 'EmailAddressNK' AS column_name, count(*) AS row_count, count(*) - count(EmailAddressNK) AS null_count, count(DISTINCT EmailAddressNK) AS distinct_count FROM dim_email_address
UNION ALL
SELECT 'dim_email_address' AS table_name, 'ProspectID' AS column_name, count(*) AS row_count, count(*) - count(ProspectID) AS null_count, count(DISTINCT ProspectID) AS distinct_count FROM dim_email_address
UNION ALL
SELECT 'dim_email_address' AS table_name, 'CEREmailID' AS column_name, count(*) AS row_count, count(*) - count(CEREmailID) AS null_count, count(DISTINCT CEREmailID) AS distinct_count FROM dim_email_address
UNION ALL
SELECT 'dim_email_address' AS table_name, 'ConstituentSK' AS column_name, count(*) AS row_count, count(*) - count(ConstituentSK) AS null_count, count(DISTINCT ConstituentSK) AS distinct_count FROM dim_email_address
UNION ALL
SELECT 'dim_email_address' AS table_name, 'SourceSK' AS column_name, count(*) AS row_count, count(*) - count(SourceSK) AS null_count, count(DISTINCT SourceSK) AS distinct_count FROM dim_email_address
UNION ALL
SELECT 'dim_email_address' AS table_name, 'Segment' AS column_name, count(*) AS row_count, count(*) - count(Segment) AS null_count, count(DISTINCT Segment) AS distinct_count FROM dim_email_address
UNION ALL
SELECT 'dim_email_address' AS table_name, 'EmailStatus' AS column_name, count(*) AS row_count, count(*) - count(EmailStatus) AS null_count, count(DISTINCT EmailStatus) AS distinct_count FROM dim_email_address
UNION ALL
SELECT 'dim_email_address' AS table_name, 'maxrowversion' AS column_name, count(*) AS row_count, count(*) - count(maxrowversion) AS null_count, count(DISTINCT maxrowversion) AS distinct_count FROM dim_email_address
UNION ALL
SELECT 'dim_email_address' AS table_name, 'ETLModifiedDate' AS column_name, count(*) AS row_count, count(*) - count(ETLModifiedDate) AS null_count, count(DISTINCT ETLModifiedDate) AS distinct_count FROM dim_email_address
UNION ALL
SELECT 'dim_constituent_demographic' AS table_name, 'ConstituentSK' AS column_name, count(*) AS row_count, count(*) - count(ConstituentSK) AS null_count, count(DISTINCT ConstituentSK) AS distinct_count FROM dim_constituent_demographic
UNION ALL
SELECT 'dim_constituent_demographic' AS table_name, 'Age' AS column_name, count(*) AS row_count, count(*) - count(Age) AS null_count, count(DISTINCT Age) AS distinct_count FROM dim_constituent_demographic
UNION ALL
SELECT 'dim_constituent_demographic' AS table_name, 'ChildrenInterestsIndicator' AS column_name, count(*) AS row_count, count(*) - count(ChildrenInterestsIndicator) AS null_count, count(DISTINCT ChildrenInterestsIndicator) AS distinct_count FROM dim_constituent_demographic
UNION ALL
SELECT 'dim_constituent_demographic' AS table_name, 'Education' AS column_name, count(*) AS row_count, count(*) - count(Education) AS null_count, count(DISTINCT Education) AS distinct_count FROM dim_constituent_demographic
UNION ALL
SELECT 'dim_constituent_demographic' AS table_name, 'EthnicCode' AS column_name, count(*) AS row_count, count(*) - count(EthnicCode) AS null_count, count(DISTINCT EthnicCode) AS distinct_count FROM dim_constituent_demographic
UNION ALL
SELECT 'dim_constituent_demographic' AS table_name, 'EthnicGroup' AS column_name, count(*) AS row_count, count(*) - count(EthnicGroup) AS null_count, count(DISTINCT EthnicGroup) AS distinct_count FROM dim_constituent_demographic
UNION ALL
SELECT 'dim_constituent_demographic' AS table_name, 'EthnicIq' AS column_name, count(*) AS row_count, count(*) - count(EthnicIq) AS null_count, count(DISTINCT EthnicIq) AS distinct_count FROM dim_constituent_demographic
UNION ALL
SELECT 'dim_constituent_demographic' AS table_name, 'EthnicIqZip4' AS column_name, count(*) AS row_count, count(*) - count(EthnicIqZip4) AS null_count, count(DISTINCT EthnicIqZip4) AS distinct_count FROM dim_constituent_demographic
UNION ALL
SELECT 'dim_constituent_demographic' AS table_name, 'GrandChildrenIndicator' AS column_name, count(*) AS row_count, count(*) - count(GrandChildrenIndicator) AS null_count, count(DISTINCT GrandChildrenIndicator) AS distinct_count FROM dim_constituent_demographic
UNION ALL
SELECT 'dim_constituent_demographic' AS table_name, 'HomeToIncomeRatio' AS column_name, count(*) AS row_count, count(*) - count(HomeToIncomeRatio) AS null_count, count(DISTINCT HomeToIncomeRatio) AS distinct_count FROM dim_constituent_demographic
UNION ALL
SELECT 'dim_constituent_demographic' AS table_name, 'HomeToIncomeRatioZip4' AS column_name, count(*) AS row_count, count(*) - count(HomeToIncomeRatioZip4) AS null_count, count(DISTINCT HomeToIncomeRatioZip4) AS distinct_count FROM dim_constituent_demographic
UNION ALL
SELECT 'dim_constituent_demographic' AS table_name, 'IncomeChangeIn12Month' AS column_name, count(*) AS row_count, count(*) - count(IncomeChangeIn12Month) AS null_count, count(DISTINCT IncomeChangeIn12Month) AS distinct_count FROM dim_constituent_demographic
UNION ALL
SELECT 'dim_constituent_demographic' AS table_name, 'IncomeIqPlus' AS column_name, count(*) AS row_count, count(*) - count(IncomeIqPlus) AS null_count, count(DISTINCT IncomeIqPlus) AS distinct_count FROM dim_constituent_demographic
UNION ALL
SELECT 'dim_constituent_demographic' AS table_name, 'IncomeIqPlusDisplay' AS column_name, count(*) AS row_count, count(*) - count(IncomeIqPlusDisplay) AS null_count, count(DISTINCT IncomeIqPlusDisplay) AS distinct_count FROM dim_constituent_demographic
UNION ALL
SELECT 'dim_constituent_demographic' AS table_name, 'IncomeIqPlusDisplayZip4' AS column_name, count(*) AS row_count, count(*) - count(IncomeIqPlusDisplayZip4) AS null_count, count(DISTINCT IncomeIqPlusDisplayZip4) AS distinct_count FROM dim_constituent_demographic
UNION ALL
SELECT 'dim_constituent_demographic' AS table_name, 'IncomeIqPlusRatio' AS column_name, count(*) AS row_count, count(*) - count(IncomeIqPlusRatio) AS null_count, count(DISTINCT IncomeIqPlusRatio) AS distinct_count FROM dim_constituent_demographic
UNION ALL
SELECT 'dim_constituent_demographic' AS table_name, 'IncomeIqPlusRatioZip4' AS column_name, count(*) AS row_count, count(*) - count(IncomeIqPlusRatioZip4) AS null_count, count(DISTINCT IncomeIqPlusRatioZip4) AS distinct_count FROM dim_constituent_demographic
UNION ALL
SELECT 'dim_constituent_demographic' AS table_name, 'IncomeIqPlusZip4' AS column_name, count(*) AS row_count, count(*) - count(IncomeIqPlusZip4) AS null_count, count(DISTINCT IncomeIqPlusZip4) AS distinct_count FROM dim_constituent_demographic
UNION ALL
SELECT 'dim_constituent_demographic' AS table_name, 'LanguageCode' AS column_name, count(*) AS row_count, count(*) - count(LanguageCode) AS null_count, count(DISTINCT LanguageCode) AS distinct_count FROM dim_constituent_demographic
UNION ALL
SELECT 'dim_constituent_demographic' AS table_name, 'Marital' AS column_name, count(*) AS row_count, count(*) - count(Marital) AS null_count, count(DISTINCT Marital) AS distinct_count FROM dim_constituent_demographic
UNION ALL
SELECT 'dim_constituent_demographic' AS table_name, 'SpendexEducation' AS column_name, count(*) AS row_count, count(*) - count(SpendexEducation) AS null_count, count(DISTINCT SpendexEducation) AS distinct_count FROM dim_constituent_demographic
UNION ALL
SELECT 'dim_constituent_demographic' AS table_name, 'SpendexEducationZip4' AS column_name, count(*) AS row_count, count(*) - count(SpendexEducationZip4) AS null_count, count(DISTINCT SpendexEducationZip4) AS distinct_count FROM dim_constituent_demographic
UNION ALL
SELECT 'dim_constituent_demographic' AS table_name, 'ETLModifiedDate' AS column_name, count(*) AS row_count, count(*) - count(ETLModifiedDate) AS null_count, count(DISTINCT ETLModifiedDate) AS distinct_count FROM dim_constituent_demographic
UNION ALL
SELECT 'dim_address' AS table_name, 'AddressSK' AS column_name, count(*) AS row_count, count(*) - count(AddressSK) AS null_count, count(DISTINCT AddressSK) AS distinct_count FROM dim_address
UNION ALL
SELECT 'dim_address' AS table_name, 'StreetLine' AS column_name, count(*) AS row_count, count(*) - count(StreetLine) AS null_count, count(DISTINCT StreetLine) AS distinct_count FROM dim_address
UNION ALL
SELECT 'dim_address' AS table_name, 'CityName' AS column_name, count(*) AS row_count, count(*) - count(CityName) AS null_count, count(DISTINCT CityName) AS distinct_count FROM dim_address
UNION ALL
SELECT 'dim_address' AS table_name, 'PostalCode' AS column_name, count(*) AS row_count, count(*) - count(PostalCode) AS null_count, count(DISTINCT PostalCode) AS distinct_count FROM dim_address
UNION ALL
SELECT 'dim_address' AS table_name, 'PostalCodeExtension' AS column_name, count(*) AS row_count, count(*) - count(PostalCodeExtension) AS null_count, count(DISTINCT PostalCodeExtension) AS distinct_count FROM dim_address
UNION ALL
SELECT 'dim_address' AS table_name, 'CountryCode' AS column_name, count(*) AS row_count, count(*) - count(CountryCode) AS null_count, count(DISTINCT CountryCode) AS distinct_count FROM dim_address
UNION ALL
SELECT 'dim_address' AS table_name, 'CountryDescription' AS column_name, count(*) AS row_count, count(*) - count(CountryDescription) AS null_count, count(DISTINCT CountryDescription) AS distinct_count FROM dim_address
UNION ALL
SELECT 'dim_address' AS table_name, 'ETLModifiedDate' AS column_name, count(*) AS row_count, count(*) - count(ETLModifiedDate) AS null_count, count(DISTINCT ETLModifiedDate) AS distinct_count FROM dim_address
UNION ALL
SELECT 'fact_constituent_address' AS table_name, 'ConstituentSK' AS column_name, count(*) AS row_count, count(*) - count(ConstituentSK) AS null_count, count(DISTINCT ConstituentSK) AS distinct_count FROM fact_constituent_address
UNION ALL
SELECT 'fact_constituent_address' AS table_name, 'AddressSK' AS column_name, count(*) AS row_count, count(*) - count(AddressSK) AS null_count, count(DISTINCT AddressSK) AS distinct_count FROM fact_constituent_address
UNION ALL
SELECT 'fact_constituent_address' AS table_name, 'ConstituentAddressPreferredIndicator' AS column_name, count(*) AS row_count, count(*) - count(ConstituentAddressPreferredIndicator) AS null_count, count(DISTINCT ConstituentAddressPreferredIndicator) AS distinct_count FROM fact_constituent_address
UNION ALL
SELECT 'fact_constituent_address' AS table_name, 'LinkStatus' AS column_name, count(*) AS row_count, count(*) - count(LinkStatus) AS null_count, count(DISTINCT LinkStatus) AS distinct_count FROM fact_constituent_address
UNION ALL
SELECT 'fact_constituent_address' AS table_name, 'ETLModifiedDate' AS column_name, count(*) AS row_count, count(*) - count(ETLModifiedDate) AS null_count, count(DISTINCT ETLModifiedDate) AS distinct_count FROM fact_constituent_address
UNION ALL
SELECT 'dim_constituent' AS table_name, 'ConstituentSK' AS column_name, count(*) AS row_count, count(*) - count(ConstituentSK) AS null_count, count(DISTINCT ConstituentSK) AS distinct_count FROM dim_constituent
UNION ALL
SELECT 'dim_constituent' AS table_name, 'C360ConstituentNK' AS column_name, count(*) AS row_count, count(*) - count(C360ConstituentNK) AS null_count, count(DISTINCT C360ConstituentNK) AS distinct_count FROM dim_constituent
UNION ALL
SELECT 'dim_constituent' AS table_name, 'FullName' AS column_name, count(*) AS row_count, count(*) - count(FullName) AS null_count, count(DISTINCT FullName) AS distinct_count FROM dim_constituent
UNION ALL
SELECT 'dim_constituent' AS table_name, 'ConstituentType' AS column_name, count(*) AS row_count, count(*) - count(ConstituentType) AS null_count, count(DISTINCT ConstituentType) AS distinct_count FROM dim_constituent
UNION ALL
SELECT 'dim_constituent' AS table_name, 'SourceSK' AS column_name, count(*) AS row_count, count(*) - count(SourceSK) AS null_count, count(DISTINCT SourceSK) AS distinct_count FROM dim_constituent
UNION ALL
SELECT 'dim_constituent' AS table_name, 'ETLModifiedDate' AS column_name, count(*) AS row_count, count(*) - count(ETLModifiedDate) AS null_count, count(DISTINCT ETLModifiedDate) AS distinct_count FROM dim_constituent
UNION ALL
SELECT 'dim_prospect' AS table_name, 'ProspectSK' AS column_name, count(*) AS row_count, count(*) - count(ProspectSK) AS null_count, count(DISTINCT ProspectSK) AS distinct_count FROM dim_prospect
UNION ALL
SELECT 'dim_prospect' AS table_name, 'IndividualFirstName' AS column_name, count(*) AS row_count, count(*) - count(IndividualFirstName) AS null_count, count(DISTINCT IndividualFirstName) AS distinct_count FROM dim_prospect
UNION ALL
SELECT 'dim_prospect' AS table_name, 'IndividualLastName' AS column_name, count(*) AS row_count, count(*) - count(IndividualLastName) AS null_count, count(DISTINCT IndividualLastName) AS distinct_count FROM dim_prospect
UNION ALL
SELECT 'dim_prospect' AS table_name, 'ETLModifiedDate' AS column_name, count(*) AS row_count, count(*) - count(ETLModifiedDate) AS null_count, count(DISTINCT ETLModifiedDate) AS distinct_count FROM dim_prospect
UNION ALL
SELECT 'dim_prospect_demographic' AS table_name, 'ProspectSK' AS column_name, count(*) AS row_count, count(*) - count(ProspectSK) AS null_count, count(DISTINCT ProspectSK) AS distinct_count FROM dim_prospect_demographic
UNION ALL
SELECT 'dim_prospect_demographic' AS table_name, 'IndividualAge' AS column_name, count(*) AS row_count, count(*) - count(IndividualAge) AS null_count, count(DISTINCT IndividualAge) AS distinct_count FROM dim_prospect_demographic
UNION ALL
SELECT 'dim_prospect_demographic' AS table_name, 'IndividualGender' AS column_name, count(*) AS row_count, count(*) - count(IndividualGender) AS null_count, count(DISTINCT IndividualGender) AS distinct_count FROM dim_prospect_demographic
UNION ALL
SELECT 'dim_prospect_demographic' AS table_name, 'Individualethnicityidentificationsystemcode' AS column_name, count(*) AS row_count, count(*) - count(Individualethnicityidentificationsystemcode) AS null_count, count(DISTINCT Individualethnicityidentificationsystemcode) AS distinct_count FROM dim_prospect_demographic
UNION ALL
SELECT 'dim_prospect_demographic' AS table_name, 'IndividualEthnicityIdentificationSystemV2Code' AS column_name, count(*) AS row_count, count(*) - count(IndividualEthnicityIdentificationSystemV2Code) AS null_count, count(DISTINCT IndividualEthnicityIdentificationSystemV2Code) AS distinct_count FROM dim_prospect_demographic
UNION ALL
SELECT 'dim_prospect_demographic' AS table_name, 'IndividualAIQ_ID' AS column_name, count(*) AS row_count, count(*) - count(IndividualAIQ_ID) AS null_count, count(DISTINCT IndividualAIQ_ID) AS distinct_count FROM dim_prospect_demographic
UNION ALL
SELECT 'dim_prospect_demographic' AS table_name, 'IndividualInfutorPID' AS column_name, count(*) AS row_count, count(*) - count(IndividualInfutorPID) AS null_count, count(DISTINCT IndividualInfutorPID) AS distinct_count FROM dim_prospect_demographic
UNION ALL
SELECT 'dim_prospect_demographic' AS table_name, 'ETLModifiedDate' AS column_name, count(*) AS row_count, count(*) - count(ETLModifiedDate) AS null_count, count(DISTINCT ETLModifiedDate) AS distinct_count FROM dim_prospect_demographic
