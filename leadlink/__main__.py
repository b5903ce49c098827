from leadlink.cli import main

main()
